WITH RECURSIVE
-- include: operators/place_pairs.sql
SELECT id_1, id_2, score, score // 10 * 10 AS band, count(*) OVER (PARTITION BY score // 10) AS band_pairs
FROM place_pairs
QUALIFY row_number() OVER (PARTITION BY score // 10 ORDER BY md5(id_1 || ':' || id_2), id_1, id_2) <= 50
