-- uses: link_sales_to_masters cleanse_load_sales build_customer_master
SELECT sale.*, customer_id, first_name, last_name, country, date_trunc('month', sale.transaction_date)::DATE AS sale_month
FROM link_sales_to_masters AS sale
JOIN cleanse_load_sales USING (id)
JOIN build_customer_master ON master_id = customer_master_id
