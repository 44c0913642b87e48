WITH
-- include: sources/source_rows.sql
cells AS (
    SELECT *, if(value IN ('NAN', 'nan', '', ' '), NULL, value) AS given, value IS NULL AS is_null
    FROM raw UNPIVOT INCLUDE NULLS (value FOR field IN (entity, address, city, zipcode))
),
lines AS (SELECT file_name, unnest(['entity', 'address', 'city', 'zipcode']) AS field FROM unnest([1, 2]) s(file_name))
SELECT file_name, field, count(is_null) AS row_count, count(*) FILTER (is_null) AS "nulls",
    count(value) - count(given) AS null_tokens, count(DISTINCT given) AS distinct_values,
    count(*) FILTER (regexp_matches(given, '^[\t-\r ]|[\t-\r ]$')) AS outer_space,
    count(*) FILTER (regexp_matches(given, '[a-z]')) AS lower_case,
    count(*) FILTER (regexp_matches(given, '[^A-Za-z0-9 ]')) AS special,
    max(length(given))::INT AS max_length
FROM lines LEFT JOIN cells USING (file_name, field) GROUP BY file_name, field
