-- uses: cleanse_load_sales cleanse_load_customers build_customer_master
WITH sales AS (FROM cleanse_load_sales), customers AS (FROM cleanse_load_customers),
masters AS (FROM build_customer_master)
-- include: linked
