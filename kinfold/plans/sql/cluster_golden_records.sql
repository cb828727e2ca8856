-- uses: customer_clusters cleanse_load_customers cleanse_load_sales
WITH customers AS (FROM cleanse_load_customers), matches AS (
    SELECT cluster_id AS matched_id_1, id AS matched_id_2, 0 AS rule_number FROM customer_clusters WHERE id > cluster_id
), credited AS (
    SELECT max(cluster_id) AS cluster_id
    FROM customer_clusters JOIN customers USING (id) JOIN cleanse_load_sales AS sale USING (customer_id)
    GROUP BY sale.id
)
SELECT cluster_id, cluster_size, golden.* EXCLUDE (master_id, reference_id, merged_ids, merged_with_rules, source_system),
       (SELECT count(*) FROM credited WHERE credited.cluster_id = reference_id) AS sale_count
FROM (
    -- include: first_merge
) AS golden
JOIN customer_clusters ON id = reference_id
