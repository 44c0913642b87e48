WITH RECURSIVE
-- include: operators/filled_rows.sql
compared AS (
    SELECT l.id AS id_1, r.id AS id_2, l.entity AS a, r.entity AS b
    FROM filled l JOIN filled r USING (address, city, zipcode) WHERE l.file_name = 1 AND r.file_name = 2
),
-- include: functions/ratcliff_scores.sql
links AS (
    SELECT id_1, id_2, score FROM compared JOIN scores USING (a, b) WHERE score >= 70
    QUALIFY row_number() OVER (PARTITION BY id_1 ORDER BY score DESC, id_2) = 1
        AND row_number() OVER (PARTITION BY id_2 ORDER BY score DESC, id_1) = 1
)
SELECT id_1, id_2, score
FROM (SELECT id AS id_1 FROM filled WHERE file_name = 1)
LEFT JOIN links USING (id_1)
FULL JOIN (SELECT id AS id_2 FROM filled WHERE file_name = 2) USING (id_2)
