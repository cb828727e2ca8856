-- uses: active_matches cleanse_load_customers
SELECT reference_id,
       row_number() OVER (PARTITION BY reference_id ORDER BY matched_id DESC NULLS FIRST, matched_with_rule)::INT
           AS line_number,
       matched_id, matched_with_rule, c.* EXCLUDE (id, customer_id, created_date, updated_date, mdm_complete),
       customer_id, created_date, updated_date
FROM (
    FROM active_matches UNION SELECT matched_id_1, NULL, NULL FROM active_matches
) AS lines(reference_id, matched_id, matched_with_rule)
JOIN cleanse_load_customers AS c ON c.id = coalesce(matched_id, reference_id)
