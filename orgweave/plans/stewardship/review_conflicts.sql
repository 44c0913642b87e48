WITH RECURSIVE
-- include: operators/labelled_pairs.sql
joins AS (SELECT unnest([id_1, id_2]) AS here, unnest([id_2, id_1]) AS there FROM labelled WHERE is_match),
reached AS (
    SELECT id_1, id_1 AS here FROM labelled WHERE NOT is_match
    UNION
    SELECT id_1, there FROM reached JOIN joins USING (here)
),
grouped AS (SELECT id_1, min(here) AS group_id, count(*) AS group_size FROM reached GROUP BY id_1),
walks AS (
    SELECT *, id_1 AS here, 0 AS steps FROM grouped
    UNION
    SELECT id_1, group_id, group_size, there, steps + 1 FROM walks JOIN joins USING (here) WHERE steps < group_size
)
SELECT id_1, id_2, group_id, group_size, min(steps) AS path_length
FROM labelled JOIN walks USING (id_1) WHERE NOT is_match AND here = id_2 GROUP BY ALL
