-- uses: import_customer_files import_sales_files
WITH customers AS MATERIALIZED (
    FROM (
        WITH staged AS (FROM import_customer_files)
        -- include: cleanse_customers
    )
    WHERE customer_id IS NOT NULL AND created_date > '1900-01-01'
), sales AS (
    FROM (
        WITH staged AS (FROM import_sales_files)
        -- include: cleanse_sales
    )
    WHERE transaction_id IS NOT NULL AND created_date > '1900-01-01'
), texts AS (
    SELECT 'first' AS kind, first_name AS text FROM customers UNION SELECT 'last', last_name FROM customers
), similar_names AS MATERIALIZED (
    -- include: similar_texts
), lefts AS (FROM customers), rights AS (FROM customers), matches AS MATERIALIZED (
    FROM (
        -- include: rules_met
    )
    WHERE matched_id_1 < matched_id_2
), masters AS MATERIALIZED (
    -- include: first_merge
)
SELECT sale.*, reference_id, first_name, last_name, email_address
FROM (
    -- include: linked
) AS sale
JOIN masters ON master_id = customer_master_id
