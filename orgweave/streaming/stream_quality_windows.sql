WITH
-- include: sources/feed_rows.sql
-- include: functions/plain_text.sql
timed AS (
    SELECT *, epoch_us(if(sent_at <= received_at, sent_at, received_at)) AS micros,
        (plain_entity || plain_address || plain_city || plain_zipcode) IS NULL AS is_incomplete
    FROM plain
)
SELECT file_name, to_timestamp(floor(micros / 3600e6) * 3600) AS hour_start, count(*) AS records,
    count(*) FILTER (epoch_us(received_at) - micros > 86400e6) AS late_records,
    count(*) FILTER (is_incomplete) AS incomplete,
    count(*) FILTER (NOT is_incomplete AND z.zipcode IS NULL) AS unknown_zips
FROM timed LEFT JOIN zip_directory z ON z.zipcode = plain_zipcode GROUP BY ALL
