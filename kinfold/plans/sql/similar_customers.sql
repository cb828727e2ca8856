-- uses: cleanse_load_customers
WITH lefts AS (FROM cleanse_load_customers), rights AS (FROM lefts)
-- include: name_similarities
WHERE a.id < b.id
