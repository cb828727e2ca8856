-- uses: similar_customers find_customer_matches
WITH pairs AS (
    SELECT *, [matched_id_1, matched_id_2] NOT IN (
        SELECT [matched_id_1, matched_id_2] FROM find_customer_matches WHERE rule_number < 4
    ) AS fuzzy_only
    FROM similar_customers
)
SELECT threshold_percent, count(matched_id_1) AS pair_count, count(*) FILTER (fuzzy_only) AS fuzzy_only_count,
       len(list_distinct(list(matched_id_1) || list(matched_id_2))) AS customer_count
FROM (VALUES (60), (70), (80), (90), (100)) AS thresholds(threshold_percent)
LEFT JOIN pairs ON least(first_similarity, last_similarity) >= threshold_percent / 100
GROUP BY threshold_percent
