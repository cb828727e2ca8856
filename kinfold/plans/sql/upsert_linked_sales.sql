-- uses: delta_load_sales cleanse_load_customers new_customers merge_delta_into_master link_sales_to_masters
WITH sales AS (FROM delta_load_sales), masters AS (FROM merge_delta_into_master),
customers AS (FROM cleanse_load_customers UNION ALL BY NAME FROM new_customers)
SELECT sale.*, former.customer_master_id AS previous_master_id
FROM (
    -- include: linked
) AS sale
LEFT JOIN link_sales_to_masters AS former USING (id)
