-- uses: checked_records
SELECT row_number() OVER (ORDER BY file_id, record_number) AS id,
       fields[1] AS transaction_id,
       fields[2] AS customer_id,
       fields[3] AS product_id,
       fields[4]::DATE AS transaction_date,
       fields[5]::INT AS quantity,
       fields[6]::DECIMAL(10,2) AS total_amount,
       fields[7] AS currency,
       fields[8] AS payment_method,
       received_at AS created_date,
       received_at AS updated_date
FROM checked_records
WHERE entity = 'sales' AND reason IS NULL
