-- include: sources/feed_rows.sql
-- include: operators/clean_records.sql
-- routed: each record of the feed with its best master row and its decision.
compared AS (
    SELECT record_id, m.id, s.entity AS a, m.entity AS b
    FROM stored s JOIN master_records m USING (address, city, zipcode)
),
-- include: functions/ratcliff_scores.sql
routed AS (
    SELECT *, CASE
        WHEN NOT is_complete THEN 'incomplete' WHEN score = 100 THEN 'known' WHEN score >= 70 THEN 'similar' ELSE 'new'
    END AS decision
    FROM stored LEFT JOIN (
        SELECT record_id, first(id ORDER BY score DESC, id) AS master_id, max(score) AS score
        FROM compared JOIN scores USING (a, b) GROUP BY record_id
    ) USING (record_id)
)
