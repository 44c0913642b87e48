WITH
ordered AS (
    SELECT *, row_number() OVER (ORDER BY address, entity, id) AS turn
    FROM master_records WHERE '' NOT IN (entity, address, city, zipcode)
),
neighbours AS (
    SELECT l, r, (r.turn - l.turn)::INT AS gap FROM ordered l JOIN ordered r ON r.turn BETWEEN l.turn + 1 AND l.turn + 5
    WHERE [l.address, l.city, l.zipcode] <> [r.address, r.city, r.zipcode]
),
compared AS (SELECT unnest([l.entity, l.address]) AS a, unnest([r.entity, r.address]) AS b FROM neighbours),
-- include: functions/edit_distances.sql
SELECT l.id AS id_1, r.id AS id_2, gap, e.distance AS entity_distance, s.distance AS address_distance
FROM neighbours
JOIN distances e ON e.a = l.entity AND e.b = r.entity
JOIN distances s ON s.a = l.address AND s.b = r.address
WHERE e.distance <= 2 AND s.distance <= 2
