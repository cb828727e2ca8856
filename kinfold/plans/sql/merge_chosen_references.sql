-- uses: golden_records active_matches
WITH requests AS (SELECT DISTINCT reference_id FROM review_decisions WHERE reference_id IS NOT NULL),
closed AS (
    SELECT min(reference_id) AS reference_id
    FROM (SELECT *, unnest([matched_id_1, matched_id_2]) AS reference_id FROM active_matches)
    SEMI JOIN requests USING (reference_id)
    SEMI JOIN golden_records USING (reference_id)
    GROUP BY matched_id_1, matched_id_2, rule_number
)
SELECT reference_id, if(source_system IS NULL, 'not_found', 'merged') AS status,
       golden_records.* EXCLUDE (reference_id, source_system),
       (SELECT count(*) FROM closed WHERE closed.reference_id = requests.reference_id) AS closed_matches
FROM requests LEFT JOIN golden_records USING (reference_id)
