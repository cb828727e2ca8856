-- uses: matched_records
SELECT matched_id_1, matched_id_2, a.customer_id = b.customer_id AS same_business_key
FROM matched_records
WHERE rule_number = 1
