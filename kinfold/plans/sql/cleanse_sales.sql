-- The sales rows of `staged` with their text cleansed.
SELECT id, transaction_id, customer_id, product_id, transaction_date, quantity, total_amount,
       currency, payment_method, created_date, updated_date
FROM (
    SELECT id, transaction_date, quantity, total_amount, created_date, updated_date,
           nullif(regexp_replace(trim(COLUMNS(* EXCLUDE (
               id, transaction_date, quantity, total_amount, created_date, updated_date
           )), ' '), '[ \t\n\v\f\r]+', ' ', 'g'), '')
    FROM staged
)
