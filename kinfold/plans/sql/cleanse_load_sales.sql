SELECT *, false AS mdm_complete
FROM (
    WITH staged AS (FROM stg_sales)
    -- include: cleanse_sales
)
WHERE transaction_id IS NOT NULL AND greatest(created_date, updated_date) > TIMESTAMP '1900-01-01'
