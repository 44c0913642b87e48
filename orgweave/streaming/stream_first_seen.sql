WITH RECURSIVE
-- include: sources/feed_rows.sql
-- include: operators/clean_records.sql
SELECT entity, address, city, zipcode, first(record_id ORDER BY received_at, record_id) AS first_record_id,
    first(file_name ORDER BY received_at, record_id) AS file_name,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at, count(*) AS records
FROM stored WHERE is_complete GROUP BY entity, address, city, zipcode
