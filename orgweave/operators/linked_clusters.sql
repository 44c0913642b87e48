-- clustered: every row of filled with the lowest id that links connect it to. golden: one row per cluster.
compared AS (
    SELECT l.id AS id_1, r.id AS id_2, least(l.entity, r.entity) AS a, greatest(l.entity, r.entity) AS b
    FROM filled l JOIN filled r USING (address, city, zipcode)
    UNION ALL
    SELECT l.id, r.id, least(l.address, r.address), greatest(l.address, r.address)
    FROM filled l JOIN filled r USING (entity, city, zipcode)
    WHERE split_part(l.address, ' ', 1) = split_part(r.address, ' ', 1)
),
-- include: functions/ratcliff_scores.sql
links AS (SELECT id_1, id_2 FROM compared JOIN scores USING (a, b) WHERE score >= 70),
reached AS (SELECT id, id AS other FROM filled UNION SELECT id, id_2 FROM reached JOIN links ON id_1 = other),
clustered AS (SELECT * FROM filled JOIN (SELECT id, min(other) AS cluster_id FROM reached GROUP BY id) USING (id)),
golden AS (
    SELECT cluster_id, first(entity ORDER BY length(entity) DESC, entity) AS entity,
        first(address ORDER BY length(address) DESC, address) AS address,
        city, zipcode, count(*) AS members, sum(count_occurrences)::BIGINT AS count_occurrences
    FROM clustered GROUP BY cluster_id, city, zipcode
)
