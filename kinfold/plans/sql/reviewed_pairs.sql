-- uses: exclude_reviewed_matches
SELECT matched_id_1, matched_id_2,
       string_agg(rule_number, ',' ORDER BY rule_number) AS rule_set,
       string_agg(rule_number, ',' ORDER BY rule_number) FILTER (NOT to_be_merged) AS rejected_rules,
       string_agg(rule_number, ',' ORDER BY rule_number) FILTER (to_be_merged) AS active_rules
FROM exclude_reviewed_matches
GROUP BY ALL
