WITH RECURSIVE
-- include: sources/source_rows.sql
-- include: operators/clean_records.sql
filled AS (
    SELECT row_number() OVER (ORDER BY zipcode, city, address, entity, file_name) AS id,
        entity, address, city, zipcode, count(*) AS count_occurrences
    FROM stored WHERE is_complete
    GROUP BY entity, address, city, zipcode, file_name
),
-- include: operators/linked_clusters.sql
SELECT * FROM golden
