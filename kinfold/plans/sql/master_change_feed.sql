-- uses: merge_delta_into_master master_values
WITH wide AS (FROM merge_delta_into_master)
SELECT master_id, attribute, change, former.value AS old_value, present.value AS new_value
FROM (
    -- include: attribute_values
) AS present
LEFT JOIN master_values AS former USING (master_id, attribute)
WHERE former.value IS DISTINCT FROM present.value
