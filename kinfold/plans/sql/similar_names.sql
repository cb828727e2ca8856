-- uses: cleanse_load_customers delta_load_customers
WITH everyone AS (FROM cleanse_load_customers UNION ALL BY NAME FROM delta_load_customers),
texts AS (SELECT 'first' AS kind, first_name AS text FROM everyone UNION SELECT 'last', last_name FROM everyone)
-- include: similar_texts
