-- uses: cleanse_load_sales
WITH sales AS (
    SELECT id, transaction_id, total_amount, min(id) OVER (PARTITION BY transaction_id) AS original_id,
           struct_pack(customer_id, product_id, transaction_date, quantity, currency, payment_method) AS details
    FROM cleanse_load_sales
)
SELECT later.id, later.transaction_id, later.original_id,
       CASE WHEN later.details IS DISTINCT FROM original.details THEN 'conflict'
            WHEN later.total_amount IS DISTINCT FROM original.total_amount THEN 'amount_differs'
            ELSE 'copy' END AS kind,
       (later.total_amount - original.total_amount)::DECIMAL(11,2) AS amount_difference
FROM sales AS later JOIN sales AS original ON original.id = later.original_id AND original.id <> later.id
