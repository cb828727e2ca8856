-- Every delivered record with its fields as castable text, or with the reason why it is unfit.
-- uses: declared_fields
WITH records AS (
    SELECT file_id, entity, received_at, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_number
    FROM (SELECT *, regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\r\n])+') AS lines FROM import_files)
), fields AS (
    SELECT * EXCLUDE (parts), len(parts) AS field_count, unnest(parts) AS part, generate_subscripts(parts, 1) AS place
    FROM (SELECT * EXCLUDE (line), regexp_extract_all(',' || line, ',((?:"[^"]*")+|[^,]*)', 1) AS parts FROM records)
    WHERE record_number > 0
), unquoted AS (
    SELECT *, nullif(if(part LIKE '"%', replace(part[2:-2], '""', '"'), part), '') AS raw FROM fields
), typed AS (
    SELECT *, CASE
        WHEN type = 'string' THEN raw
        WHEN type = 'boolean' AND lower(raw) IN ('true', 'false') THEN raw
        WHEN type = 'integer' AND regexp_full_match(raw, '[+-]?[0-9]+') THEN try_cast(raw AS INT)::VARCHAR
        WHEN type = 'decimal' AND regexp_full_match(raw, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN try_cast(raw AS DECIMAL(10,2))::VARCHAR
        WHEN type = 'date' AND regexp_full_match(raw, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try_cast(
            if(raw[-2:] < '70', '20', '19') || regexp_replace(raw, '(.*)/(.*)/(.*)', '\3-\1-\2') AS DATE
        )::VARCHAR
    END AS value
    FROM unquoted JOIN (SELECT *, count(*) OVER (PARTITION BY entity) AS expected FROM declared_fields) USING (entity, place)
), faults AS (
    SELECT *, CASE
        WHEN field_count <> expected THEN 'field_count'
        WHEN place = 1 AND raw IS NULL THEN 'missing_key'
        WHEN length(raw) > max_length THEN 'too_long'
        WHEN raw IS NOT NULL AND value IS NULL THEN 'bad_value'
    END AS fault
    FROM typed
)
SELECT file_id, record_number, entity, received_at, list(value ORDER BY place) AS fields,
       arg_min(fault, place) AS reason,
       arg_min(column_name, place) FILTER (fault <> 'field_count') AS column_name
FROM faults
GROUP BY file_id, record_number, entity, received_at
