-- uses: build_customer_master
WITH wide AS (FROM build_customer_master)
-- include: attribute_values
