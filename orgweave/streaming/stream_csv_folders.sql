WITH RECURSIVE
-- include: sources/source_rows.sql
-- include: operators/clean_records.sql
SELECT entity, address, city, zipcode, file_name, count(*) AS copies FROM stored WHERE is_complete GROUP BY ALL
