-- uses: delta_load_customers
WITH known AS (
    SELECT customer_id, min(created_date) AS known_at
    FROM (
        WITH staged AS (FROM stg_customer)
        -- include: cleanse_customers
        UNION ALL BY NAME FROM delta_load_customers
    )
    GROUP BY customer_id
)
SELECT id, customer_id, if(known_at IS NULL, 'waiting', 'released') AS status, known_at,
       (epoch_us(known_at) - epoch_us(created_date)) // 1000000 AS wait_seconds
FROM (
    WITH staged AS (FROM stg_sales)
    -- include: cleanse_sales
)
LEFT JOIN known USING (customer_id)
WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND (known_at > created_date OR known_at IS NULL)
