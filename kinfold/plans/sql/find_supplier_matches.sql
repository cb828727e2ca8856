-- uses: cleanse_load_suppliers
WITH s AS (FROM cleanse_load_suppliers),
texts AS (SELECT 'name' AS kind, unnest([supplier_name, contact_name]) AS text FROM s), alike AS MATERIALIZED (
    -- include: similar_texts
    AND similarity >= 0.8
)
FROM (
    SELECT a.id, b.id, 1 FROM s AS a JOIN s AS b USING (supplier_name, contact_name, email_address)
    UNION SELECT a.id, b.id, 2 FROM s AS a JOIN s AS b USING (supplier_name, email_address)
    UNION SELECT a.id, b.id, 2 FROM s AS a JOIN s AS b USING (contact_name, email_address)
    UNION SELECT a.id, b.id, 3 FROM s AS a JOIN s AS b USING (supplier_name, phone_number)
    UNION SELECT a.id, b.id, 3 FROM s AS a JOIN s AS b USING (supplier_name, address)
    UNION SELECT a.id, b.id, 4 FROM s AS a
          JOIN alike AS firm ON firm.text_1 = a.supplier_name
          JOIN alike AS contact ON contact.text_1 = a.contact_name
          JOIN s AS b ON b.supplier_name = firm.text_2 AND b.contact_name = contact.text_2
) AS found(matched_id_1, matched_id_2, rule_number)
WHERE matched_id_1 < matched_id_2
