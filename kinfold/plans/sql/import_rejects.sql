-- uses: checked_records
SELECT file_id, record_number, entity, reason, column_name FROM checked_records WHERE reason IS NOT NULL
