-- uses: cleanse_load_customers delta_load_customers
SELECT * EXCLUDE (outcome), false AS mdm_complete, if(outcome = 'loaded', 'inserted', 'replaced') AS change
FROM delta_load_customers
WHERE outcome IN ('loaded', 'id_conflict')
UNION ALL
SELECT * EXCLUDE (mdm_complete), true, 'kept'
FROM cleanse_load_customers
WHERE id NOT IN (SELECT id FROM delta_load_customers WHERE outcome = 'id_conflict')
