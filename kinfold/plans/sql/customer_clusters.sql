-- uses: cleanse_load_customers active_matches
WITH nodes AS (FROM cleanse_load_customers), links AS (FROM active_matches)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
-- include: connected
