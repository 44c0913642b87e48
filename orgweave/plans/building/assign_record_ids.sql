WITH RECURSIVE
-- include: sources/source_rows.sql
-- include: operators/clean_records.sql
SELECT row_number() OVER (ORDER BY zipcode, city, address, entity, file_name) AS id,
    sha256(concat_ws('|', entity, address, city, zipcode, file_name)) AS record_key,
    entity, address, city, zipcode, file_name, count(*) AS copies
FROM stored WHERE is_complete
GROUP BY entity, address, city, zipcode, file_name
