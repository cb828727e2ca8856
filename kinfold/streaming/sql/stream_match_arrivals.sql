-- uses: build_customer_master delta_load_customers
WITH lefts AS (SELECT master_id AS id, * FROM build_customer_master),
rights AS (FROM delta_load_customers WHERE customer_id IS NOT NULL), pairs AS (
    SELECT matched_id_2 AS id, matched_id_1 AS master_id, string_agg(rule_number, ',' ORDER BY rule_number) AS rule_set
    FROM (
        -- include: rules_met
    )
    GROUP BY ALL
)
SELECT id, count(master_id) AS master_count, max(master_id) AS master_id, arg_max(rule_set, master_id) AS rule_set
FROM rights LEFT JOIN pairs USING (id)
GROUP BY id
