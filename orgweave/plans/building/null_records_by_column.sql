WITH RECURSIVE
-- include: sources/source_rows.sql
-- include: operators/clean_records.sql
SELECT null_column, entity, address, city, zipcode, file_name
FROM (
    SELECT *, unnest(['entity', 'address', 'city', 'zipcode']) AS null_column,
        unnest([entity, address, city, zipcode]) AS value
    FROM clean
)
WHERE value IS NULL
