-- uses: cleanse_load_suppliers find_supplier_matches
WITH records AS (FROM cleanse_load_suppliers), matches AS (FROM find_supplier_matches)
-- include: catalog_members
