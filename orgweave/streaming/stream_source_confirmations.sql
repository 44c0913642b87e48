WITH RECURSIVE
-- include: sources/feed_rows.sql
-- include: operators/clean_records.sql
SELECT r.record_id, first(c.record_id ORDER BY c.received_at, c.record_id) AS confirmed_by,
    min(c.received_at) AS confirmed_at
FROM stored r LEFT JOIN stored c
    ON c.file_name = 2 AND [r.entity, r.address, r.city, r.zipcode] = [c.entity, c.address, c.city, c.zipcode]
    AND abs(epoch_us(r.received_at) - epoch_us(c.received_at)) <= 86400e6
WHERE r.file_name = 1 AND r.is_complete GROUP BY r.record_id
