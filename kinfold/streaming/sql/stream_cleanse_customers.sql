-- uses: delta_load_customers
SELECT * EXCLUDE (outcome), (count(*) OVER (PARTITION BY id))::INT AS version_count
FROM (
    WITH staged AS (FROM stg_customer)
    -- include: cleanse_customers
    UNION ALL BY NAME FROM delta_load_customers
)
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC, outcome IS NULL) = 1
