-- The eight golden attributes of `wide` as rows of attribute and value.
FROM (SELECT * REPLACE (date_of_birth::VARCHAR AS date_of_birth) FROM wide)
UNPIVOT INCLUDE NULLS (value FOR attribute IN (
    first_name, last_name, email_address, phone_number, address, date_of_birth, account_status, country
))
