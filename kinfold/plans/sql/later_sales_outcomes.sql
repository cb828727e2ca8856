-- uses: cleanse_load_sales
WITH target AS (FROM cleanse_load_sales), staged AS (FROM stg_sales_delta), cleansed AS (
    SELECT *, transaction_id AS business_key FROM (
        -- include: cleanse_sales
    )
)
-- include: load_outcomes
