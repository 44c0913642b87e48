WITH RECURSIVE
-- include: plans/loading/repair_attempts.sql
arrivals AS (
    SELECT entity, address, city, zipcode, file_name, n, min(id) AS id
    FROM (SELECT *, count(*) AS n FROM (SELECT * EXCLUDE (null_column) FROM attempts) GROUP BY ALL)
    LEFT JOIN master_records USING (entity, address, city, zipcode, file_name)
    WHERE status = 'repaired' GROUP BY ALL
)
SELECT id AS old_id, m.entity, m.address, m.city, m.zipcode, m.file_name,
    count_occurrences + coalesce(n, 0) AS count_occurrences
FROM master_records m LEFT JOIN arrivals USING (id)
UNION ALL
SELECT NULL, entity, address, city, zipcode, file_name, n FROM arrivals WHERE id IS NULL
