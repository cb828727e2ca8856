-- uses: checked_records
SELECT row_number() OVER (ORDER BY file_id, record_number) AS id,
       fields[1] AS supplier_id,
       fields[2] AS supplier_name,
       fields[3] AS contact_name,
       fields[4] AS phone_number,
       fields[5] AS email_address,
       fields[6] AS address,
       fields[7] AS country,
       received_at AS created_date,
       received_at AS updated_date
FROM checked_records
WHERE entity = 'supplier' AND reason IS NULL
