-- The `sales` that reach one of `masters` through `customers`, each with the highest master reached.
SELECT s.id, transaction_id, product_id, max(master_id) AS customer_master_id, transaction_date, quantity,
       total_amount, currency, payment_method, s.created_date, s.updated_date
FROM sales AS s
JOIN customers AS c USING (customer_id)
JOIN (
    -- include: memberships
) AS m ON m.id = c.id
GROUP BY ALL
