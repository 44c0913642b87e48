-- include: sources/source_rows.sql
-- include: operators/clean_records.sql
-- counted: each distinct complete record of a source with the sizes of its groups.
counted AS (
    SELECT entity, address, city, zipcode, file_name, count(*) AS copies,
        sum(count(*)) OVER (PARTITION BY address, city, zipcode, file_name)::BIGINT AS place_rows,
        sum(count(*)) OVER (PARTITION BY entity, city, zipcode, file_name)::BIGINT AS name_rows
    FROM clean WHERE is_complete
    GROUP BY entity, address, city, zipcode, file_name
)
