-- uses: delta_load_sales upsert_linked_sales
SELECT id, customer_id, customer_master_id IS NOT NULL AS mdm_complete,
       CASE WHEN previous_master_id IS NOT NULL THEN 1 WHEN customer_master_id IS NOT NULL THEN 2 END AS completed_cycle
FROM delta_load_sales LEFT JOIN upsert_linked_sales USING (id)
