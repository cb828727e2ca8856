-- uses: cleanse_load_products
WITH p AS (FROM cleanse_load_products), texts AS (SELECT category AS kind, product_name AS text FROM p), alike AS (
    -- include: similar_texts
    AND similarity >= 0.8
)
FROM (
    SELECT a.id, b.id, 1 FROM p AS a JOIN p AS b USING (product_name, category, supplier_id)
    UNION SELECT a.id, b.id, 2 FROM p AS a JOIN p AS b
          ON (a.product_id = b.product_id OR a.product_name = b.product_name)
         AND (a.category = b.category OR a.supplier_id = b.supplier_id)
    UNION SELECT a.id, b.id, 3 FROM alike
          JOIN p AS a ON a.category = kind AND a.product_name = text_1
          JOIN p AS b ON b.category = kind AND b.product_name = text_2
) AS found(matched_id_1, matched_id_2, rule_number)
WHERE matched_id_1 < matched_id_2
