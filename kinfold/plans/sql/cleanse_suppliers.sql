-- The supplier rows of `staged` with their text cleansed.
SELECT id, supplier_id, supplier_name, contact_name, phone_number, email_address, address,
       country, created_date, updated_date
FROM (
    SELECT id, created_date, updated_date,
           nullif(regexp_replace(trim(COLUMNS(* EXCLUDE (
               id, created_date, updated_date
           )), ' '), '[ \t\n\v\f\r]+', ' ', 'g'), '')
    FROM staged
)
