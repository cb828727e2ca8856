-- uses: later_sales_outcomes master_cross_reference
SELECT id, transaction_id, product_id,
       (SELECT max(master_id) FROM master_cross_reference AS x WHERE x.customer_id = sale.customer_id)
           AS customer_master_id,
       transaction_date, quantity, total_amount, currency, payment_method, created_date, updated_date
FROM (
    WITH staged AS (FROM stg_sales)
    -- include: cleanse_sales
    UNION ALL BY NAME FROM later_sales_outcomes
) AS sale
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC, outcome IS NULL) = 1
