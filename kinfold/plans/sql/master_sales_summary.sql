-- uses: golden_sales
SELECT customer_master_id, currency, first_name, last_name, country, count(*) AS sale_count,
       coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS amount,
       count(DISTINCT customer_id) AS key_count, count(DISTINCT product_id) AS product_count,
       min(transaction_date) AS first_sale, max(transaction_date) AS last_sale
FROM golden_sales
GROUP BY ALL
