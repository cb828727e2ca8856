-- uses: build_customer_master
SELECT * EXCLUDE (master_id, merged_ids, merged_with_rules) FROM build_customer_master WHERE merged_ids IS NOT NULL
