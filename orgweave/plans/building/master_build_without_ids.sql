WITH RECURSIVE
-- include: plans/building/batch_rows.sql
SELECT entity, address, city, zipcode, file_name, count(*) AS count_occurrences FROM batches GROUP BY ALL
