-- uses: delta_load_customers
SELECT * EXCLUDE (outcome) FROM delta_load_customers WHERE outcome = 'loaded'
