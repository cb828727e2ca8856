-- uses: import_sales_files checked_records
SELECT file_id, record_number, sale.* EXCLUDE (id, created_date, updated_date)
FROM (
    WITH staged AS (FROM import_sales_files)
    -- include: cleanse_sales
) AS sale
JOIN (
    SELECT file_id, record_number, row_number() OVER (ORDER BY file_id, record_number) AS id
    FROM checked_records
    WHERE entity = 'sales' AND reason IS NULL
) USING (id)
WHERE transaction_id IS NOT NULL
