-- uses: cleanse_load_sales link_sales_to_masters product_members build_product_master
SELECT id, customer_master_id, product_master_id, supplier_master_id,
       s.transaction_date, s.quantity, s.total_amount, s.currency
FROM cleanse_load_sales AS s
LEFT JOIN (SELECT product_id, max(master_id) AS product_master_id FROM product_members GROUP BY ALL) USING (product_id)
LEFT JOIN link_sales_to_masters USING (id)
LEFT JOIN build_product_master ON master_id = product_master_id
