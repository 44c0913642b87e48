WITH RECURSIVE
-- include: sources/feed_rows.sql
-- include: functions/rule_results.sql
sightings AS (
    SELECT trim(bare_entity) AS entity,
        to_timestamp((floor(epoch(received_at) / 86400) - unnest(range(7))) * 86400) AS window_start
    FROM ruled
)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, entity))::INT AS entity_no,
    entity, count(*) AS records
FROM sightings
WHERE entity <> '' AND NOT EXISTS (
    SELECT * FROM brand_rules WHERE contains(entity, coalesce(second_needle, ''))
        AND if(match_kind = 'starts', starts_with(entity, needle), contains(entity, needle))
)
GROUP BY window_start, entity QUALIFY entity_no <= 10
