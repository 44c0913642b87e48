-- place_pairs: every two comparable master rows of a place, with the score of their names.
-- include: operators/filled_rows.sql
compared AS (
    SELECT l.id AS id_1, r.id AS id_2, least(l.entity, r.entity) AS a, greatest(l.entity, r.entity) AS b,
        l.count_occurrences + r.count_occurrences AS occurrences
    FROM filled l JOIN filled r USING (address, city, zipcode)
    WHERE l.id < r.id
),
-- include: functions/ratcliff_scores.sql
place_pairs AS (SELECT * FROM compared JOIN scores USING (a, b))
