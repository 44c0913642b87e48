WITH RECURSIVE
-- include: sources/feed_rows.sql
-- include: operators/clean_records.sql
compared AS (
    SELECT record_id, lag(record_id) OVER place AS previous_record_id, lag(entity) OVER place AS a, entity AS b
    FROM stored WHERE is_complete WINDOW place AS (PARTITION BY address, city, zipcode ORDER BY received_at, record_id)
),
-- include: functions/ratcliff_scores.sql
SELECT record_id, previous_record_id, a AS previous_entity, b AS entity, score
FROM compared JOIN scores USING (a, b) WHERE score < 70
