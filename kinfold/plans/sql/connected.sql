-- For each id of `nodes`, the smallest id that `links` connect it to.
FROM (
    WITH RECURSIVE both_ways AS MATERIALIZED (
        SELECT matched_id_1 AS id, matched_id_2 AS other FROM links UNION SELECT matched_id_2, matched_id_1 FROM links
    ), reached AS (
        SELECT id, id AS origin FROM nodes WHERE id NOT IN (SELECT id FROM both_ways WHERE other < id)
        UNION
        SELECT other, origin FROM reached JOIN both_ways USING (id)
    )
    SELECT id, min(origin) AS cluster_id FROM reached GROUP BY id
)
