WITH
-- include: sources/source_rows.sql
SELECT if(COLUMNS(* EXCLUDE file_name) IN ('NAN', 'nan', '', ' '), NULL, COLUMNS(* EXCLUDE file_name)), file_name
FROM raw
