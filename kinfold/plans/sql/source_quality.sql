-- uses: cleanse_load_customers
SELECT source_system, date_trunc('month', created_date)::DATE AS load_month, count(*) AS record_count,
       count(first_name || last_name || email_address || phone_number || address || date_of_birth
             || account_status || country) AS complete_count,
       count(email_address) AS email_count,
       count(*) FILTER (regexp_full_match(email_address, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}')) AS valid_email_count,
       count(phone_number) AS phone_count,
       count(*) FILTER (regexp_full_match(phone_number, '\+?[1-9][0-9]{1,14}')) AS valid_phone_count
FROM cleanse_load_customers
GROUP BY ALL
