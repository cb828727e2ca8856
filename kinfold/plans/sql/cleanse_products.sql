-- The product rows of `staged` with their text cleansed.
SELECT id, product_id, product_name, category, price, currency, supplier_id,
       stock_level, discontinued, created_date, updated_date
FROM (
    SELECT id, price, stock_level, discontinued, created_date, updated_date,
           nullif(regexp_replace(trim(COLUMNS(* EXCLUDE (
               id, price, stock_level, discontinued, created_date, updated_date
           )), ' '), '[ \t\n\v\f\r]+', ' ', 'g'), '')
    FROM staged
)
