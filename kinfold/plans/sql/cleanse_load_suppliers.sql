SELECT *, false AS mdm_complete
FROM (
    WITH staged AS (FROM stg_supplier)
    -- include: cleanse_suppliers
)
WHERE supplier_id IS NOT NULL AND greatest(created_date, updated_date) > TIMESTAMP '1900-01-01'
