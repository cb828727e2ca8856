-- The rows of `found`, which never holds a pair in both orders, with the flag that the decisions leave.
SELECT matched_id_1, matched_id_2, rule_number, NOT EXISTS (
    FROM review_decisions AS d
    WHERE d.rule_number = found.rule_number
      AND list_sort([d.reference_id, d.matched_id]) = list_sort([matched_id_1, matched_id_2])
) AS to_be_merged
FROM found
