-- uses: find_customer_matches
WITH found AS (FROM find_customer_matches)
-- include: reviewed
