-- uses: checked_records
SELECT row_number() OVER (ORDER BY file_id, record_number) AS id,
       fields[1] AS customer_id,
       fields[2] AS first_name,
       fields[3] AS last_name,
       fields[4] AS email_address,
       fields[5] AS phone_number,
       fields[6] AS address,
       fields[7]::DATE AS date_of_birth,
       fields[8] AS account_status,
       fields[9] AS country,
       fields[10] AS source_system,
       received_at AS created_date,
       received_at AS updated_date
FROM checked_records
WHERE entity = 'customer' AND reason IS NULL
