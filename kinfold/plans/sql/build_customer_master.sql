-- uses: cleanse_load_customers active_matches
WITH customers AS (FROM cleanse_load_customers), matches AS (FROM active_matches)
-- include: first_merge
