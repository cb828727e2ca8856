-- The customer rows of `staged` with their text cleansed.
SELECT id, customer_id, first_name, last_name, email_address, phone_number, address,
       date_of_birth, account_status, country, source_system, created_date, updated_date
FROM (
    SELECT id, date_of_birth, created_date, updated_date,
           nullif(regexp_replace(trim(COLUMNS(* EXCLUDE (
               id, date_of_birth, created_date, updated_date
           )), ' '), '[ \t\n\v\f\r]+', ' ', 'g'), '')
    FROM staged
)
