WITH staged AS (
    SELECT 'stg_customer' AS table_name, column_name, raw FROM stg_customer UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        customer_id, first_name, last_name, email_address, phone_number, address, account_status, country, source_system
    ))
    UNION ALL SELECT 'stg_product', column_name, raw FROM stg_product UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        product_id, product_name, category, currency, supplier_id
    ))
    UNION ALL SELECT 'stg_supplier', column_name, raw FROM stg_supplier UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        supplier_id, supplier_name, contact_name, phone_number, email_address, address, country
    ))
    UNION ALL SELECT 'stg_sales', column_name, raw FROM stg_sales UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        transaction_id, customer_id, product_id, currency, payment_method
    ))
)
SELECT table_name, column_name, count(*) AS row_count,
       count(*) - count(raw) AS null_before, count(*) - count(clean) AS null_after,
       count(*) FILTER (raw IS DISTINCT FROM clean) AS changed_count,
       count(DISTINCT clean) AS distinct_after, max(length(clean))::INT AS max_length
FROM (SELECT *, nullif(regexp_replace(trim(raw, ' '), '[ \t\n\v\f\r]+', ' ', 'g'), '') AS clean FROM staged)
GROUP BY ALL
