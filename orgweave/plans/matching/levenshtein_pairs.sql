WITH RECURSIVE
-- include: operators/place_pairs.sql
-- include: functions/edit_distances.sql
SELECT id_1, id_2, distance, 100 * (1 - distance / longer) AS similarity
FROM compared JOIN distances USING (a, b) WHERE 10 * distance <= 3 * longer
