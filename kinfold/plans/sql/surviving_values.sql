-- Each row of `bases` that has `matches`, with its values after the merge and the lists of merged ids and rules.
SELECT base.id AS reference_id,
       string_agg(matched_id_2, ',' ORDER BY matched_id_2 DESC, rule_number) AS ids,
       string_agg(rule_number, ',' ORDER BY matched_id_2 DESC, rule_number) AS rules,
       coalesce(arg_min(offer.first_name, offer.id), min(base.first_name)) AS first_name,
       coalesce(arg_min(offer.last_name, offer.id), min(base.last_name)) AS last_name,
       coalesce(arg_min(offer.email_address, offer.id), min(base.email_address)) AS email_address,
       coalesce(arg_min(offer.phone_number, offer.id), min(base.phone_number)) AS phone_number,
       coalesce(arg_min(offer.address, offer.id), min(base.address)) AS address,
       coalesce(arg_min(offer.date_of_birth, offer.id), min(base.date_of_birth)) AS date_of_birth,
       coalesce(arg_min(offer.account_status, offer.id), min(base.account_status)) AS account_status,
       coalesce(arg_min(offer.country, offer.id), min(base.country)) AS country
FROM matches
JOIN bases AS base ON base.id = matched_id_1
JOIN (
    -- include: qualifying_values
) AS offer ON offer.id = matched_id_2
GROUP BY base.id
