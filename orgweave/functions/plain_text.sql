-- plain: raw, with each field also as plain text. The nested replacements are the letters that full
-- Unicode rules turn into several capitals, which DuckDB's upper() does not do.
plain_forms AS (
    SELECT value, trim(regexp_replace(upper(
        replace(replace(replace(replace(replace(replace(replace(replace(
            translate(regexp_replace(value, '[\t-\r ]+', ' ', 'g'), 'ŉǰẖẗẘẙẚ', 'njhtwya'),
            'ß', 'ss'), 'ﬀ', 'ff'), 'ﬁ', 'fi'), 'ﬂ', 'fl'), 'ﬃ', 'ffi'), 'ﬄ', 'ffl'), 'ﬅ', 'st'), 'ﬆ', 'st')
    ), '[^A-Z0-9 ]', '', 'g')) AS text
    FROM (SELECT DISTINCT unnest([entity, address, city, zipcode]) AS value FROM raw)
    WHERE value NOT IN ('NAN', 'nan', '', ' ')
),
plain AS (
    SELECT
        raw.*, e.text AS plain_entity, a.text AS plain_address, c.text AS plain_city,
        z.text AS unpadded_zipcode, lpad(z.text, 5, '0') AS plain_zipcode
    FROM raw
    LEFT JOIN plain_forms e ON e.value = entity
    LEFT JOIN plain_forms a ON a.value = address
    LEFT JOIN plain_forms c ON c.value = city
    LEFT JOIN plain_forms z ON z.value = zipcode
)
