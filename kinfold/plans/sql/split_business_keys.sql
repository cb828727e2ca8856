-- uses: master_cross_reference cleanse_load_sales
SELECT customer_id, count(DISTINCT id) AS record_count, count(DISTINCT master_id) AS master_count,
       max(master_id) AS chosen_master_id,
       (SELECT count(*) FROM cleanse_load_sales AS s WHERE s.customer_id = x.customer_id) AS sale_count
FROM master_cross_reference AS x
GROUP BY customer_id
HAVING count(DISTINCT master_id) > 1
