-- uses: new_customers build_customer_master
WITH lefts AS (FROM new_customers), rights AS (SELECT master_id AS id, * FROM build_customer_master), scored AS (
    SELECT matched_id_1 AS id, matched_id_2 AS master_id, least(first_similarity, last_similarity) AS score FROM (
        -- include: name_similarities
    )
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY score DESC, master_id DESC)::INT AS candidate_rank,
       master_id, score
FROM scored
WHERE score >= 0.6
QUALIFY candidate_rank <= 3
