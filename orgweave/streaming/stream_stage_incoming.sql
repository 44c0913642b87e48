WITH RECURSIVE
-- include: sources/feed_rows.sql
-- include: operators/clean_records.sql
SELECT record_id, file_name, received_at, entity, address, city, zipcode FROM clean
