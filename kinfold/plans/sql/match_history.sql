-- uses: exclude_reviewed_matches find_delta_matches
SELECT * EXCLUDE (to_be_merged), false AS to_be_merged, NOT found.to_be_merged AS is_rejected
FROM (SELECT *, 1 AS cycle FROM exclude_reviewed_matches UNION ALL SELECT *, 2 FROM find_delta_matches) AS found
