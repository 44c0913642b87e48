WITH RECURSIVE
-- include: operators/place_pairs.sql
SELECT id_1, id_2, score FROM place_pairs WHERE score >= 70
