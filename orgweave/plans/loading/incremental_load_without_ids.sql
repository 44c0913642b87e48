WITH RECURSIVE
-- include: operators/routed_records.sql
SELECT id AS old_id, entity, address, city, zipcode, file_name,
    count_occurrences + (SELECT count(*) FROM routed WHERE master_id = id AND score >= 70) AS count_occurrences
FROM master_records
UNION ALL
SELECT NULL, entity, address, city, zipcode, file_name, count(*) FROM routed WHERE decision = 'new' GROUP BY ALL
