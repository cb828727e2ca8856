-- uses: exclude_reviewed_matches
SELECT * EXCLUDE (to_be_merged) FROM exclude_reviewed_matches WHERE to_be_merged
