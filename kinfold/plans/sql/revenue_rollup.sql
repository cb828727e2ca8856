-- uses: golden_sales
SELECT CASE grouping(country, sale_month) WHEN 0 THEN 'month' WHEN 1 THEN 'country' ELSE 'currency' END AS level,
       currency, country, sale_month, count(*) AS sale_count, coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS amount,
       count(DISTINCT customer_master_id) AS master_count, count(DISTINCT customer_id) AS key_count
FROM golden_sales
GROUP BY currency, ROLLUP (country, sale_month)
