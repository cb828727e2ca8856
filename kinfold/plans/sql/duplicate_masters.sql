-- uses: merge_delta_into_master
WITH lefts AS MATERIALIZED (
    SELECT reference_id AS id, string_split(concat_ws(',', reference_id, merged_ids), ',') AS members, *
    FROM merge_delta_into_master
), rights AS (FROM lefts)
SELECT matched_id_1 AS reference_id_1, matched_id_2 AS reference_id_2,
       string_agg(rule_number, ',' ORDER BY rule_number) AS rule_set,
       list_has_any(a.members, b.members) AS shares_member,
       (a.change = 'inserted')::INT + (b.change = 'inserted')::INT AS new_masters
FROM (
    -- include: rules_met
)
JOIN lefts AS a ON a.id = matched_id_1
JOIN lefts AS b ON b.id = matched_id_2
WHERE matched_id_1 < matched_id_2
GROUP BY ALL
