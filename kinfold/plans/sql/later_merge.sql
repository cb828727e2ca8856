-- `masters` after a cycle with the new `customers`. `options` says whether singletons gain members.
FROM (
    WITH bases AS (SELECT reference_id AS id, * FROM masters), matches AS (
        -- include: later_matches
        WHERE to_be_merged
    ), merged AS MATERIALIZED (
        -- include: surviving_values
    ), earlier AS MATERIALIZED (
        SELECT master_id, reference_id,
               coalesce(merged_ids, if(grow_singletons, reference_id::VARCHAR, NULL)) || ',' || ids AS merged_ids,
               coalesce(merged_with_rules || ',', if(grow_singletons, '', NULL)) || rules AS merged_with_rules,
               merged.* EXCLUDE (reference_id, ids, rules), source_system, 'updated' AS change
        FROM (SELECT *, (SELECT grow_singletons FROM options) AS grow_singletons FROM masters)
        JOIN merged USING (reference_id)
        UNION ALL
        SELECT *, 'kept' FROM masters ANTI JOIN merged USING (reference_id)
    )
    FROM earlier
    UNION ALL
    SELECT (SELECT coalesce(max(master_id), 0) FROM masters) + row_number() OVER (ORDER BY id), id, NULL, NULL,
           first_name, last_name, email_address, phone_number, address, date_of_birth, account_status, country,
           'MDM', 'inserted'
    FROM customers
    WHERE id NOT IN (SELECT unnest(string_split(merged_ids, ','))::BIGINT FROM earlier)
)
