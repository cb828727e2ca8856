-- All pairs of `texts` (kind, text) of one kind that have half their trigrams or more in common.
FROM (
    WITH pieces AS (
        SELECT kind, text, len(trigrams) AS size, unnest(trigrams) AS trigram
        FROM (
            SELECT *, list_distinct(flatten([
                [substr('  ' || word || ' ', place, 3) FOR place IN range(1, length(word) + 2)]
                FOR word IN regexp_extract_all(lower(text), '[\p{L}\p{N}]+')
            ])) AS trigrams
            FROM (SELECT DISTINCT kind, text FROM texts)
        )
    )
    SELECT kind, a.text AS text_1, b.text AS text_2, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM pieces AS a JOIN pieces AS b USING (kind, trigram)
    GROUP BY kind, a.text, b.text, a.size, b.size
)
WHERE similarity >= 0.5
