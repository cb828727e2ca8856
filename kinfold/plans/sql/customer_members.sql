-- uses: build_customer_master cleanse_load_customers
WITH masters AS (FROM build_customer_master)
FROM (
    -- include: memberships
) JOIN cleanse_load_customers USING (id)
