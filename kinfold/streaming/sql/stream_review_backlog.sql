-- uses: exclude_reviewed_matches
SELECT matched_id_1 AS reference_id,
       count(*) FILTER (to_be_merged) AS open_rows,
       count(*) FILTER (NOT to_be_merged) AS rejected_rows,
       count(DISTINCT matched_id_2) FILTER (to_be_merged) AS open_customers,
       max((
           SELECT max(decided_at) FROM review_decisions AS d
           WHERE d.rule_number = m.rule_number AND list_sort([d.reference_id, d.matched_id]) = [matched_id_1, matched_id_2]
       )) AS last_decided_at
FROM exclude_reviewed_matches AS m
GROUP BY matched_id_1
