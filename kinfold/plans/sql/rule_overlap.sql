-- uses: reviewed_pairs
SELECT rule_set, count(*) AS pair_count,
       len(list_distinct(list(matched_id_1) || list(matched_id_2))) AS customer_count,
       count(*) FILTER (active_rules IS NULL) AS fully_rejected,
       count(active_rules || rejected_rules) AS partly_rejected
FROM reviewed_pairs
GROUP BY rule_set
