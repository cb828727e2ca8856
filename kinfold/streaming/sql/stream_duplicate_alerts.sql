-- uses: matched_records
SELECT matched_id_1, matched_id_2, string_agg(rule_number, ',' ORDER BY rule_number) AS rule_set,
       greatest(a.created_date, b.created_date) AS known_at
FROM matched_records
WHERE rule_number < 4
GROUP BY ALL
