WITH
-- include: operators/edited_rows.sql
SELECT id, entity, address, city, zipcode, file_name, count_occurrences FROM edited WHERE NOT is_closed
