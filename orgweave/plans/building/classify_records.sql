WITH RECURSIVE
-- include: operators/counted_records.sql
SELECT *,
    CASE WHEN place_rows = 1 THEN 'single' WHEN copies > 1 THEN 'repeated' ELSE 'candidate' END AS place_class,
    CASE WHEN name_rows = 1 THEN 'single' WHEN copies > 1 THEN 'repeated' ELSE 'candidate' END AS name_class
FROM counted
