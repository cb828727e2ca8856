-- uses: cleanse_load_customers
SELECT id,
       nullif(array_to_string(regexp_extract_all(lower(first_name), '[\p{L}\p{N}]+'), ' '), '') AS first_name,
       nullif(array_to_string(regexp_extract_all(lower(last_name), '[\p{L}\p{N}]+'), ' '), '') AS last_name,
       if(regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}'), email, NULL) AS email_address,
       if(length(digits) BETWEEN 2 AND 15, '+' || digits, NULL) AS phone_number,
       nullif(array_to_string([
           CASE word WHEN 'st' THEN 'street' WHEN 'rd' THEN 'road' WHEN 'ln' THEN 'lane' WHEN 'ave' THEN 'avenue'
                     WHEN 'cres' THEN 'crescent' WHEN 'sq' THEN 'square' ELSE word END
           FOR word IN regexp_extract_all(lower(address), '[\p{L}\p{N}]+')
       ], ' '), '') AS address
FROM (
    SELECT *, lower(trim(email_address, ' ')) AS email,
           ltrim(regexp_replace(regexp_extract(phone_number, '^[^xX]*'), '[^0-9]', '', 'g'), '0') AS digits
    FROM cleanse_load_customers
)
