-- uses: customer_clusters cleanse_load_customers
WITH nodes AS (FROM cleanse_load_customers), links AS (
    SELECT cluster_id AS matched_id_1, id AS matched_id_2 FROM customer_clusters
    UNION SELECT a.id, b.id FROM nodes AS a JOIN nodes AS b USING (last_name, address)
    UNION SELECT a.id, b.id FROM nodes AS a JOIN nodes AS b USING (last_name, phone_number)
)
SELECT id, home.cluster_id AS household_id, count(*) OVER household AS record_count,
       count(DISTINCT person.cluster_id) OVER household AS person_count
FROM (
    -- include: connected
) AS home
JOIN customer_clusters AS person USING (id)
WINDOW household AS (PARTITION BY home.cluster_id)
