WITH RECURSIVE
-- include: sources/feed_rows.sql
-- include: operators/clean_records.sql
candidates AS (
    SELECT record_id, s.entity, s.address, m FROM stored s JOIN master_records m
        ON s.zipcode = m.zipcode AND split_part(s.address, ' ', 1) = split_part(m.address, ' ', 1)
),
compared AS (SELECT unnest([entity, address]) AS a, unnest([m.entity, m.address]) AS b FROM candidates),
-- include: functions/edit_distances.sql
SELECT record_id,
    (row_number() OVER (PARTITION BY record_id ORDER BY e.distance + s.distance, m.id))::INT AS candidate_no,
    m.id AS master_id, e.distance + s.distance AS distance
FROM candidates
JOIN distances e ON e.a = entity AND e.b = m.entity
JOIN distances s ON s.a = address AND s.b = m.address
QUALIFY candidate_no <= 3
