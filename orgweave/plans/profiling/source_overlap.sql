WITH RECURSIVE
-- include: sources/source_rows.sql
-- include: operators/clean_records.sql
found AS (
    SELECT compared_on, sum(DISTINCT file_name) AS files
    FROM (
        SELECT file_name, unnest(['entity', 'place', 'name', 'record']) AS compared_on, unnest(
            [[entity], [address, city, zipcode], [entity, city, zipcode], [entity, address, city, zipcode]]
        ) AS value
        FROM stored WHERE is_complete
    )
    GROUP BY compared_on, value
)
SELECT compared_on, count(*) FILTER (files = 1) AS only_1, count(*) FILTER (files = 2) AS only_2,
    count(*) FILTER (files = 3) AS in_both, in_both / nullif(count(files), 0) AS jaccard
FROM unnest(['entity', 'place', 'name', 'record']) k(compared_on) LEFT JOIN found USING (compared_on)
GROUP BY compared_on
