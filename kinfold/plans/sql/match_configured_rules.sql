-- uses: standardize_customers cleanse_load_customers find_customer_matches
WITH c AS MATERIALIZED (
    SELECT s.*, customer_id, date_of_birth::VARCHAR AS born
    FROM standardize_customers AS s JOIN cleanse_load_customers USING (id)
), texts AS (
    SELECT born AS kind, address AS text FROM c UNION SELECT customer_id, unnest([first_name, last_name]) FROM c
), alike AS MATERIALIZED (
    -- include: similar_texts
)
SELECT *, [matched_id_1, matched_id_2] NOT IN (SELECT [matched_id_1, matched_id_2] FROM find_customer_matches) AS is_new
FROM (
    SELECT a.id, b.id, 5 FROM c AS a JOIN c AS b USING (last_name)
    WHERE a.phone_number = b.phone_number OR a.email_address = b.email_address
    UNION
    SELECT a.id, b.id, 6 FROM c AS a JOIN c AS b USING (born)
    JOIN alike ON kind = born AND text_1 = a.address AND text_2 = b.address AND similarity >= 0.8
    UNION
    SELECT a.id, b.id, 7 FROM c AS a JOIN c AS b USING (customer_id)
    JOIN alike ON kind = customer_id
    WHERE (text_1 = a.first_name AND text_2 = b.first_name) OR (text_1 = a.last_name AND text_2 = b.last_name)
) AS found(matched_id_1, matched_id_2, rule_number)
WHERE matched_id_1 < matched_id_2
