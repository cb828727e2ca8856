-- uses: cleanse_load_customers
WITH lefts AS (FROM cleanse_load_customers), rights AS (FROM lefts)
SELECT *, true AS to_be_merged FROM (
    -- include: rules_met
)
WHERE matched_id_1 < matched_id_2
