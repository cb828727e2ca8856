-- One row per master of `records` and member, with `turn`: matches by id, and then the reference itself.
SELECT dense_rank() OVER (ORDER BY is_alone, reference_id) AS master_id, reference_id, records.*,
       row_number() OVER (PARTITION BY reference_id ORDER BY id = reference_id, id) AS turn
FROM (
    SELECT matched_id_1, unnest([matched_id_1, matched_id_2]), false FROM matches
    UNION SELECT id, id, true FROM records WHERE id NOT IN (SELECT unnest([matched_id_1, matched_id_2]) FROM matches)
) AS members(reference_id, id, is_alone)
JOIN records USING (id)
