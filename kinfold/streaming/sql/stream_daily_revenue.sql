-- uses: golden_sales
SELECT transaction_date, country, currency, count(*) AS sale_count,
       coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS amount
FROM (SELECT DISTINCT * EXCLUDE (id, created_date, updated_date) FROM golden_sales)
WHERE transaction_date IS NOT NULL
GROUP BY ALL
