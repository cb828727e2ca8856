-- One row per customer of `lefts`, customer of `rights` and rule that the two meet.
SELECT a.id AS matched_id_1, b.id AS matched_id_2, 1 AS rule_number
FROM lefts AS a JOIN rights AS b USING (first_name, last_name, email_address)
UNION SELECT a.id, b.id, 2 FROM lefts AS a JOIN rights AS b USING (first_name, email_address)
UNION SELECT a.id, b.id, 2 FROM lefts AS a JOIN rights AS b USING (first_name, date_of_birth)
UNION SELECT a.id, b.id, 2 FROM lefts AS a JOIN rights AS b USING (last_name, email_address)
UNION SELECT a.id, b.id, 2 FROM lefts AS a JOIN rights AS b USING (last_name, date_of_birth)
UNION SELECT a.id, b.id, 3 FROM lefts AS a JOIN rights AS b USING (first_name, phone_number)
UNION SELECT a.id, b.id, 3 FROM lefts AS a JOIN rights AS b USING (first_name, address)
UNION SELECT matched_id_1, matched_id_2, 4 FROM (
    -- include: name_similarities
)
WHERE least(first_similarity, last_similarity) >= 0.8
