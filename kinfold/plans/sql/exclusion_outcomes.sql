-- uses: find_customer_matches
SELECT *, (outcome <> 'not_found')::INT AS rows_updated
FROM (
    SELECT d.*, CASE WHEN f.to_be_merged THEN 'forward' WHEN r.to_be_merged THEN 'reversed' ELSE 'not_found' END AS outcome
    FROM (SELECT reference_id, matched_id, rule_number, count(*) AS times_entered FROM review_decisions GROUP BY ALL) AS d
    LEFT JOIN find_customer_matches AS f
        ON f.matched_id_1 = reference_id AND f.matched_id_2 = matched_id AND f.rule_number = d.rule_number
    LEFT JOIN find_customer_matches AS r
        ON r.matched_id_2 = reference_id AND r.matched_id_1 = matched_id AND r.rule_number = d.rule_number
)
