-- uses: reviewed_pairs customer_members
SELECT matched_id_1, matched_id_2, if(active_rules IS NULL, 'third_record', 'other_rule') AS reason,
       rejected_rules, active_rules, min(a.reference_id) AS shared_reference_id
FROM reviewed_pairs
JOIN customer_members AS a ON a.id = matched_id_1
JOIN customer_members AS b ON b.id = matched_id_2 AND b.master_id = a.master_id
WHERE rejected_rules IS NOT NULL
GROUP BY ALL
