-- include: sources/source_rows.sql
-- include: operators/clean_records.sql
-- sizes: the number of records, n, in each block of each blocking.
sizes AS (
    SELECT blocking, count(*) AS n
    FROM (
        SELECT unnest(['place', 'name', 'zip']) AS blocking,
            unnest([[address, city, zipcode], [entity, city, zipcode], [zipcode]]) AS value
        FROM clean WHERE is_complete
    )
    GROUP BY blocking, value
)
