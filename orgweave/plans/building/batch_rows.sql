-- include: operators/counted_records.sql
-- batches: the trimmed rows of the four batches.
contested AS (
    SELECT 3 AS batch_no, * FROM counted WHERE copies = 1 AND place_rows > 1
    UNION ALL
    SELECT 4, * FROM counted WHERE copies = 1 AND name_rows > 1
),
compared AS (
    SELECT *, row_number() OVER place AS row_num,
        nth_value(entity, 1) OVER place AS a, nth_value(entity, 2) OVER place AS b
    FROM contested
    WINDOW place AS (
        PARTITION BY batch_no, address, city, zipcode ORDER BY entity, file_name
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
    QUALIFY row_num <= 2 AND nth_value(file_name, 1) OVER place = nth_value(file_name, 2) OVER place
),
-- include: functions/ratcliff_scores.sql
batches AS (
    SELECT batch_no, nullif(trim(entity), '') AS entity, nullif(trim(address), '') AS address,
        nullif(trim(city), '') AS city, nullif(trim(zipcode), '') AS zipcode, file_name
    FROM (
        SELECT if(copies > 1, 2, 1) AS batch_no, * FROM counted WHERE place_rows = 1 OR copies > 1
        UNION ALL BY NAME
        SELECT * FROM compared JOIN scores USING (a, b) WHERE row_num = 2 OR score < 70
    )
)
