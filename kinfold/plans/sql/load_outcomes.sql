-- Why each row of `cleansed` does or does not enter `target`. `business_key` is the row's key.
SELECT * EXCLUDE (business_key), CASE
    WHEN created_date <= (SELECT coalesce(max(created_date), '1900-01-01') FROM target)
     AND updated_date <= (SELECT coalesce(max(updated_date), '1900-01-01') FROM target) THEN 'stale'
    WHEN business_key IS NULL THEN 'blank_key'
    WHEN id IN (SELECT id FROM target) THEN 'id_conflict'
    ELSE 'loaded'
END AS outcome
FROM cleansed
