-- uses: master_cross_reference
SELECT a.source_system AS source_1, b.source_system AS source_2, count(DISTINCT master_id) AS master_count
FROM master_cross_reference AS a JOIN master_cross_reference AS b USING (master_id)
WHERE a.id <> b.id AND a.source_system <= b.source_system
GROUP BY ALL
