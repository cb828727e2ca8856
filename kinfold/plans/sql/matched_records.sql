-- uses: find_customer_matches cleanse_load_customers
SELECT matched_id_1, matched_id_2, rule_number, a, b
FROM find_customer_matches
JOIN cleanse_load_customers AS a ON a.id = matched_id_1
JOIN cleanse_load_customers AS b ON b.id = matched_id_2
