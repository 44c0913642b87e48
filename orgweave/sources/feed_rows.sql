-- raw: each record of the feed once.
raw AS (
    SELECT DISTINCT
        raw_name AS entity, raw_address AS address, raw_city AS city, raw_zip AS zipcode,
        file_name, record_id, sent_at, received_at
    FROM incoming_records
)
