-- uses: cleanse_load_sales cleanse_load_customers cleanse_load_products cleanse_load_suppliers
SELECT link, missing_key, count(*) AS row_count, min(created_date) AS first_seen, max(created_date) AS last_seen
FROM (
    SELECT 'sales_customer' AS link, customer_id AS missing_key, created_date
    FROM cleanse_load_sales ANTI JOIN cleanse_load_customers USING (customer_id)
    UNION ALL
    SELECT 'sales_product', product_id, created_date
    FROM cleanse_load_sales ANTI JOIN cleanse_load_products USING (product_id)
    UNION ALL
    SELECT 'product_supplier', supplier_id, created_date
    FROM cleanse_load_products ANTI JOIN cleanse_load_suppliers USING (supplier_id)
)
WHERE missing_key IS NOT NULL
GROUP BY ALL
