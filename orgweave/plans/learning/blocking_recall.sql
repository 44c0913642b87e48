WITH
-- include: operators/labelled_pairs.sql
keyed AS (
    SELECT * FROM (
        SELECT id, unnest(['place_and_file', 'place', 'name', 'house', 'zip']) AS blocking, unnest([
            [address, city, zipcode, file_name::VARCHAR], [address, city, zipcode], [entity, city, zipcode],
            [zipcode, string_split(address, ' ')[1]], [zipcode]
        ]) AS value
        FROM master_records
    )
    WHERE list_count(value) = len(value)
),
pairs AS (
    SELECT blocking, x.id AS id_1, y.id AS id_2 FROM keyed x JOIN keyed y USING (blocking, value) WHERE x.id < y.id
),
counts AS (
    SELECT blocking, count(id_1) AS candidate_pairs, (SELECT count(*) FROM labelled WHERE is_match) AS matches,
        count(*) FILTER (is_match) AS matches_found
    FROM unnest(['place_and_file', 'place', 'name', 'house', 'zip']) k(blocking)
    LEFT JOIN pairs USING (blocking) LEFT JOIN labelled USING (id_1, id_2)
    GROUP BY blocking
)
SELECT *, matches_found / nullif(matches, 0) AS recall FROM counts
