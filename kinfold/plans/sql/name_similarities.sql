-- The similarities of both names for the customers of `lefts` and `rights` where each is 0.5 or more.
-- uses: similar_names
SELECT a.id AS matched_id_1, b.id AS matched_id_2, f.similarity AS first_similarity, l.similarity AS last_similarity
FROM lefts AS a
JOIN similar_names AS f ON f.kind = 'first' AND f.text_1 = a.first_name
JOIN similar_names AS l ON l.kind = 'last' AND l.text_1 = a.last_name
JOIN rights AS b ON b.first_name = f.text_2 AND b.last_name = l.text_2
