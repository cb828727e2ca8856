-- uses: build_customer_master
SELECT reference_id, merged_ids, merged_with_rules, len(list_distinct(string_split(merged_ids, ','))) AS member_count
FROM build_customer_master
WHERE merged_ids IS NOT NULL
