-- uses: build_customer_master new_customers
WITH masters AS (FROM build_customer_master), customers AS (FROM new_customers),
options AS (SELECT false AS grow_singletons)
-- include: later_merge
