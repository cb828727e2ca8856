-- uses: cleanse_load_customers find_customer_matches
WITH judged AS (
    SELECT same_person, (
        SELECT coalesce(list(rule_number), []) FROM find_customer_matches
        WHERE matched_id_1 = least(id_1, id_2) AND matched_id_2 = greatest(id_1, id_2)
    ) AS rules
    FROM match_labels
    WHERE id_1 <> id_2
      AND id_1 IN (SELECT id FROM cleanse_load_customers) AND id_2 IN (SELECT id FROM cleanse_load_customers)
)
SELECT rule_number,
       count(*) FILTER (predicted AND same_person) AS true_positives,
       count(*) FILTER (predicted AND NOT same_person) AS false_positives,
       count(*) FILTER (NOT predicted AND same_person) AS false_negatives,
       count(*) FILTER (NOT predicted AND NOT same_person) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS match_precision,
       true_positives / nullif(true_positives + false_negatives, 0) AS match_recall
FROM (
    SELECT *, if(rule_number = 0, len(rules) > 0, list_contains(rules, rule_number)) AS predicted
    FROM (VALUES (0), (1), (2), (3), (4)) AS numbers(rule_number) LEFT JOIN judged ON same_person IS NOT NULL
)
GROUP BY rule_number
