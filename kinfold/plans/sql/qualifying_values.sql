-- The values of `customers` that may replace a golden value; the others are null.
SELECT id,
       if(source_system = 'CRM', COLUMNS(['first_name', 'last_name', 'account_status', 'country']), NULL),
       if(source_system = 'CRM' OR regexp_full_match(email_address, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}'),
          email_address, NULL) AS email_address,
       if(source_system = 'CRM' OR regexp_full_match(phone_number, '\+?[1-9][0-9]{1,14}'), phone_number, NULL) AS phone_number,
       address, date_of_birth
FROM customers
