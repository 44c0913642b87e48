WITH RECURSIVE
-- include: sources/source_rows.sql
-- include: operators/clean_records.sql
SELECT entity, address, city, zipcode, file_name,
    count(*) AS copies, count(DISTINCT [raw_name, raw_address, raw_city, raw_zip]) AS raw_forms
FROM clean WHERE is_complete
GROUP BY ALL HAVING copies > 1
