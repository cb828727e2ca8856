-- uses: supplier_members
SELECT master_id, reference_id, string_agg(id, ',' ORDER BY id) AS member_ids,
       arg_min(supplier_name, turn) AS supplier_name,
       arg_min(contact_name, turn) AS contact_name,
       arg_min(phone_number, turn) FILTER (id = reference_id OR regexp_full_match(phone_number, '\+?[1-9][0-9]{1,14}')) AS phone_number,
       arg_min(email_address, turn) FILTER (
           id = reference_id OR regexp_full_match(email_address, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}')
       ) AS email_address,
       arg_min(address, turn) AS address,
       arg_min(country, turn) AS country
FROM supplier_members
GROUP BY master_id, reference_id
