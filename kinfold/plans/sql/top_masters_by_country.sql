-- uses: master_sales_summary
SELECT country, currency,
       row_number() OVER (PARTITION BY country, currency ORDER BY amount DESC, customer_master_id)::INT AS amount_rank,
       customer_master_id, amount, sale_count
FROM master_sales_summary
WHERE country IS NOT NULL AND currency IS NOT NULL
QUALIFY amount_rank <= 10
