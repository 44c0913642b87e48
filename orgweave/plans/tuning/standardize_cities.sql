WITH
-- include: sources/source_rows.sql
-- include: functions/plain_text.sql
spellings AS (
    SELECT plain_zipcode AS zipcode, plain_city AS city, count(*) AS row_count
    FROM plain WHERE unpadded_zipcode <> '' AND plain_city <> '' GROUP BY ALL
)
SELECT *, if(levenshtein(city, usual_city) <= 3, usual_city, city) AS standard_city
FROM (SELECT *, first(city) OVER (PARTITION BY zipcode ORDER BY row_count DESC, city) AS usual_city FROM spellings)
