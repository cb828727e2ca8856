-- uses: product_members supplier_members
SELECT *, (SELECT max(master_id) FROM supplier_members AS s WHERE s.supplier_id = golden.supplier_id) AS supplier_master_id
FROM (
    SELECT master_id, reference_id, string_agg(id, ',' ORDER BY id) AS member_ids,
           arg_min(product_name, turn) AS product_name,
           arg_min(category, turn) AS category,
           arg_min(price, turn) FILTER (id = reference_id OR currency IS NOT NULL)::DECIMAL(10,2) AS price,
           arg_min(currency, turn) FILTER (id = reference_id OR price IS NOT NULL) AS currency,
           arg_min(supplier_id, turn) AS supplier_id,
           arg_min(stock_level, turn) AS stock_level,
           arg_min(discontinued, turn) AS discontinued
    FROM product_members
    GROUP BY master_id, reference_id
) AS golden
