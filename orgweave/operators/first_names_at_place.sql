-- include: operators/counted_records.sql
-- ranked: the candidates of each place with their rank, and the score of the first two.
compared AS (
    SELECT *, (row_number() OVER place)::INT AS row_num,
        nth_value(entity, 1) OVER place AS a, nth_value(entity, 2) OVER place AS b,
        nth_value(file_name, 1) OVER place = nth_value(file_name, 2) OVER place AS is_pair
    FROM counted WHERE copies = 1 AND place_rows > 1
    WINDOW place AS (
        PARTITION BY address, city, zipcode ORDER BY entity, file_name
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
),
-- include: functions/ratcliff_scores.sql
ranked AS (SELECT compared.*, score AS fuzzy_score FROM compared LEFT JOIN scores USING (a, b))
