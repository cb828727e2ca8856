-- uses: matched_records
SELECT matched_id_1, matched_id_2,
       (a.first_name = b.first_name) IS TRUE AS same_first_name,
       (a.last_name = b.last_name) IS TRUE AS same_last_name,
       (a.email_address = b.email_address) IS TRUE AS same_email,
       (a.date_of_birth = b.date_of_birth) IS TRUE AS same_birth_date
FROM matched_records
WHERE rule_number = 2
