-- uses: customer_clusters cleanse_load_customers new_customers
WITH nodes AS MATERIALIZED (FROM cleanse_load_customers UNION ALL BY NAME FROM new_customers),
lefts AS (FROM nodes), rights AS (FROM nodes), found AS (
    FROM (
        -- include: rules_met
    )
    WHERE matched_id_1 < matched_id_2
), links AS MATERIALIZED (
    FROM (
        -- include: reviewed
    )
    WHERE to_be_merged
)
SELECT id, present.cluster_id, former.cluster_id AS previous_cluster_id,
       count(DISTINCT former.cluster_id) OVER (PARTITION BY present.cluster_id) AS earlier_clusters
FROM (
    -- include: connected
) AS present
LEFT JOIN customer_clusters AS former USING (id)
