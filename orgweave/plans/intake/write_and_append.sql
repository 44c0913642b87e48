SELECT 'parquet' AS file_format, * FROM master_records
UNION ALL
SELECT 'csv', id,
    nullif(regexp_replace(COLUMNS('entity|address|city|zipcode'), '^[\x00- ]+|[\x00- ]+$', '', 'g'), ''),
    file_name, count_occurrences
FROM master_records
