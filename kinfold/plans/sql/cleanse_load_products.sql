SELECT *, false AS mdm_complete
FROM (
    WITH staged AS (FROM stg_product)
    -- include: cleanse_products
)
WHERE product_id IS NOT NULL AND greatest(created_date, updated_date) > TIMESTAMP '1900-01-01'
