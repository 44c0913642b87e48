WITH
-- include: sources/source_rows.sql
-- include: functions/plain_text.sql
given AS (
    SELECT city AS raw_city, zipcode AS raw_zip, plain_city, unpadded_zipcode, plain_zipcode,
        lpad(nullif(regexp_extract(zipcode, '[0-9]+'), ''), 5, '0') AS digits, count(*) AS row_count
    FROM plain WHERE (plain_city || plain_zipcode) IS NOT NULL GROUP BY ALL
),
accepted AS (SELECT zipcode, city, unnest(list_append(other_cities, city)) AS name FROM zip_directory),
repairs AS (
    SELECT *, 1 AS preference FROM given JOIN accepted ON zipcode = lpad(plain_city, 5, '0') AND name = unpadded_zipcode
    UNION ALL
    SELECT *, if(name = plain_city, 2, 3) FROM given JOIN accepted ON zipcode = digits
    WHERE levenshtein(name, plain_city) <= 2
)
SELECT raw_city, raw_zip, g.row_count,
    coalesce(['swapped', 'leading_digits', 'city_typo'][min(preference)], 'none') AS repair,
    arg_min(r.city, preference) AS city, arg_min(r.zipcode, preference) AS zipcode
FROM given g
ANTI JOIN accepted a ON a.zipcode = g.plain_zipcode AND a.name = g.plain_city
LEFT JOIN repairs r USING (raw_city, raw_zip)
GROUP BY ALL
