WITH RECURSIVE
-- include: sources/feed_rows.sql
-- include: operators/clean_records.sql
arrivals AS (
    SELECT entity, address, city, zipcode, file_name, count(DISTINCT record_id) AS n, min(id) AS id
    FROM stored LEFT JOIN master_records USING (entity, address, city, zipcode, file_name)
    WHERE is_complete GROUP BY ALL
)
SELECT id AS old_id, m.entity, m.address, m.city, m.zipcode, m.file_name,
    count_occurrences + coalesce(n, 0) AS count_occurrences
FROM master_records m LEFT JOIN arrivals USING (id)
UNION ALL
SELECT NULL, entity, address, city, zipcode, file_name, n FROM arrivals WHERE id IS NULL
