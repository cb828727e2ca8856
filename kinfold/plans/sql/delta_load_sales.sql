-- uses: cleanse_load_sales later_sales_outcomes
SELECT * EXCLUDE (mdm_complete), 1 AS load_number FROM cleanse_load_sales
UNION ALL
SELECT * EXCLUDE (outcome), 2 FROM later_sales_outcomes WHERE outcome = 'loaded'
