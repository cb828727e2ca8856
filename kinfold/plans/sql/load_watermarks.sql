-- uses: cleanse_load_customers cleanse_load_products cleanse_load_suppliers cleanse_load_sales
SELECT entity, staged_rows, loaded_rows,
       coalesce(created, '1900-01-01') AS created_watermark, coalesce(updated, '1900-01-01') AS updated_watermark
FROM (
    SELECT 'customer', (SELECT count(*) FROM stg_customer), count(*), max(created_date), max(updated_date)
    FROM cleanse_load_customers
    UNION ALL
    SELECT 'product', (SELECT count(*) FROM stg_product), count(*), max(created_date), max(updated_date)
    FROM cleanse_load_products
    UNION ALL
    SELECT 'supplier', (SELECT count(*) FROM stg_supplier), count(*), max(created_date), max(updated_date)
    FROM cleanse_load_suppliers
    UNION ALL
    SELECT 'sales', (SELECT count(*) FROM stg_sales), count(*), max(created_date), max(updated_date)
    FROM cleanse_load_sales
) AS loads(entity, staged_rows, loaded_rows, created, updated)
