-- uses: master_values member_values
SELECT reference_id, attribute, count(*) AS distinct_values,
       first(held.value ORDER BY holders DESC, held.value) AS top_value, max(holders) AS top_count,
       coalesce(max(holders) FILTER (held.value = golden.value), 0) AS golden_count
FROM (
    SELECT reference_id, attribute, value, count(*) AS holders FROM member_values WHERE value IS NOT NULL GROUP BY ALL
) AS held
JOIN master_values AS golden USING (reference_id, attribute)
GROUP BY reference_id, attribute
HAVING count(*) > 1
