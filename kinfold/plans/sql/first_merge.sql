-- The masters that a first cycle makes of `customers` and their `matches`.
SELECT row_number() OVER (ORDER BY merged_ids IS NULL, reference_id) AS master_id, *, 'MDM' AS source_system
FROM (
    SELECT reference_id, reference_id || ',' || ids AS merged_ids, rules || ',' || rules AS merged_with_rules,
           * EXCLUDE (reference_id, ids, rules)
    FROM (
        WITH bases AS (FROM customers)
        -- include: surviving_values
    )
    UNION ALL
    SELECT id, NULL, NULL, first_name, last_name, email_address, phone_number, address, date_of_birth,
           account_status, country
    FROM customers
    WHERE id NOT IN (SELECT unnest([matched_id_1, matched_id_2]) FROM matches)
)
