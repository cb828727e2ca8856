-- uses: cleanse_load_customers new_customers delta_load_sales sales_completion_flags
-- uses: match_history merge_delta_into_master
WITH customers AS (SELECT 1 AS cycle FROM cleanse_load_customers UNION ALL SELECT 2 FROM new_customers),
masters AS (SELECT *, if(change = 'inserted', 2, 1) AS cycle FROM merge_delta_into_master)
SELECT cycle, measure, count(*) AS row_count
FROM (
    SELECT cycle, unnest(['customers_loaded', 'customers_completed']) FROM customers
    UNION ALL SELECT load_number, 'sales_loaded' FROM delta_load_sales
    UNION ALL SELECT completed_cycle, 'sales_completed' FROM sales_completion_flags WHERE mdm_complete
    UNION ALL SELECT cycle, 'matches_found' FROM match_history
    UNION ALL SELECT cycle, 'matches_rejected' FROM match_history WHERE is_rejected
    UNION ALL SELECT cycle, 'masters_inserted' FROM masters
    UNION ALL SELECT cycle, 'singletons_inserted' FROM masters WHERE merged_ids IS NULL
    UNION ALL SELECT 2, 'masters_last_updated' FROM masters WHERE change = 'updated'
) AS events(cycle, measure)
GROUP BY ALL
