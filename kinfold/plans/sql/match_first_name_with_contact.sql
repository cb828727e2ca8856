-- uses: matched_records
SELECT matched_id_1, matched_id_2,
       (a.phone_number = b.phone_number) IS TRUE AS same_phone,
       (a.address = b.address) IS TRUE AS same_address
FROM matched_records
WHERE rule_number = 3
