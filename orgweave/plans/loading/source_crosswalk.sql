WITH RECURSIVE
-- include: sources/source_rows.sql
-- include: operators/clean_records.sql
forms AS (SELECT *, count(*) AS copies FROM stored GROUP BY ALL)
SELECT f.file_name, raw_name, raw_address, raw_city, raw_zip, copies,
    first(id ORDER BY m.file_name <> f.file_name, id) AS master_id
FROM forms f LEFT JOIN master_records m USING (entity, address, city, zipcode) GROUP BY ALL
