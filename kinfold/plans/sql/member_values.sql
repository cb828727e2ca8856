-- uses: customer_members
WITH wide AS (FROM customer_members)
-- include: attribute_values
