-- uses: cleanse_load_customers
WITH target AS (FROM cleanse_load_customers), staged AS (FROM stg_customer_delta), cleansed AS (
    SELECT *, customer_id AS business_key FROM (
        -- include: cleanse_customers
    )
)
-- include: load_outcomes
