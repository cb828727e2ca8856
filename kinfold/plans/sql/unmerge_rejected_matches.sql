-- uses: cleanse_load_customers find_customer_matches build_customer_master
WITH customers AS (FROM cleanse_load_customers), matches AS (FROM find_customer_matches), former AS MATERIALIZED (
    -- include: first_merge
), differing AS (
    SELECT * EXCLUDE (master_id) FROM build_customer_master EXCEPT SELECT * EXCLUDE (master_id) FROM former
)
SELECT *, 'deleted' AS change FROM former ANTI JOIN build_customer_master USING (reference_id)
UNION ALL
SELECT master_id, differing.*, 'updated' FROM differing JOIN former USING (reference_id)
UNION ALL
SELECT (SELECT max(master_id) FROM former) + row_number() OVER (ORDER BY reference_id), *, 'inserted'
FROM differing ANTI JOIN former USING (reference_id)
