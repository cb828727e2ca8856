-- uses: checked_records
SELECT row_number() OVER (ORDER BY file_id, record_number) AS id,
       fields[1] AS product_id,
       fields[2] AS product_name,
       fields[3] AS category,
       fields[4]::DECIMAL(10,2) AS price,
       fields[5] AS currency,
       fields[6] AS supplier_id,
       fields[7]::INT AS stock_level,
       fields[8]::BOOLEAN AS discontinued,
       received_at AS created_date,
       received_at AS updated_date
FROM checked_records
WHERE entity = 'product' AND reason IS NULL
