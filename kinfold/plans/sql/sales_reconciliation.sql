-- uses: cleanse_load_sales link_sales_to_masters
SELECT CASE WHEN id NOT IN (SELECT id FROM cleanse_load_sales) THEN 'not_loaded'
            WHEN id IN (SELECT id FROM link_sales_to_masters) THEN 'linked'
            WHEN customer_id IS NULL THEN 'no_customer_key'
            ELSE 'unknown_customer' END AS fate,
       currency, count(*) AS sale_count, coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS amount
FROM (
    WITH staged AS (FROM stg_sales)
    -- include: cleanse_sales
)
GROUP BY fate, currency
