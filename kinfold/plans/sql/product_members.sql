-- uses: cleanse_load_products find_product_matches
WITH records AS (FROM cleanse_load_products), matches AS (FROM find_product_matches)
-- include: catalog_members
