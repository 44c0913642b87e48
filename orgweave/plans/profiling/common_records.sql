WITH
-- include: sources/source_rows.sql
given AS (
    SELECT if(COLUMNS(* EXCLUDE file_name) IN ('NAN', 'nan', '', ' '), NULL, COLUMNS(* EXCLUDE file_name)), file_name
    FROM raw
)
SELECT entity, address, city, zipcode, count(*) FILTER (file_name = 1) AS rows_1,
    count(*) FILTER (file_name = 2) AS rows_2, least(rows_1, rows_2) AS rows_common
FROM given GROUP BY entity, address, city, zipcode HAVING rows_common > 0
