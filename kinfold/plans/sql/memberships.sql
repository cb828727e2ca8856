-- One row per row of `masters` and member.
SELECT DISTINCT master_id, reference_id, unnest(string_split(concat_ws(',', reference_id, merged_ids), ','))::BIGINT AS id
FROM masters
