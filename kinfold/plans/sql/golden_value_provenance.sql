-- uses: cleanse_load_customers active_matches master_values member_values
WITH customers AS (FROM cleanse_load_customers), wide AS (
    -- include: qualifying_values
), winners AS (
    SELECT matched_id_1 AS reference_id, attribute, min(id) FILTER (value IS NOT NULL) AS winner
    FROM active_matches JOIN (
        -- include: attribute_values
    ) ON id = matched_id_2
    GROUP BY ALL
)
SELECT reference_id, attribute, golden.value AS golden_value, supplier.id AS supplied_by, supplier.source_system,
       CASE WHEN winner IS NULL THEN 'kept' WHEN attribute IN ('address', 'date_of_birth') THEN 'present'
            WHEN supplier.source_system = 'CRM' THEN 'crm' ELSE 'valid' END AS ground,
       golden.value IS DISTINCT FROM own.value AS changed
FROM winners
JOIN master_values AS golden USING (reference_id, attribute)
JOIN (FROM member_values WHERE id = reference_id) AS own USING (reference_id, attribute)
JOIN customers AS supplier ON supplier.id = coalesce(winner, reference_id)
