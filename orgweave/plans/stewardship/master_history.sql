WITH changes AS (
    SELECT id, NULL AS edited_at, NULL AS edit_id, entity, address, city, zipcode, false AS is_closed
    FROM master_records
    UNION ALL
    SELECT master_id, edited_at, edit_id, new_entity, new_address, new_city, new_zipcode, NULL
    FROM master_edits WHERE edit_kind = 'fix'
    UNION ALL
    SELECT master_id, edited_at, edit_id, NULL, NULL, NULL, NULL, edit_kind = 'close'
    FROM master_edits WHERE edit_kind IN ('close', 'reopen')
),
states AS (
    SELECT id, edited_at, struct_pack(
        entity := last_value(entity IGNORE NULLS) OVER so_far, address := last_value(address IGNORE NULLS) OVER so_far,
        city := last_value(city IGNORE NULLS) OVER so_far, zipcode := last_value(zipcode IGNORE NULLS) OVER so_far,
        is_closed := last_value(is_closed IGNORE NULLS) OVER so_far
    ) AS state
    FROM changes SEMI JOIN master_records USING (id)
    WINDOW so_far AS (PARTITION BY id ORDER BY edited_at NULLS FIRST, edit_id)
    QUALIFY row_number() OVER (PARTITION BY id, edited_at ORDER BY edit_id DESC) = 1
),
versions AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY edited_at NULLS FIRST)
)
SELECT id, (row_number() OVER life)::INT AS version_no, state.*,
    edited_at AS valid_from, lead(edited_at) OVER life AS valid_to
FROM versions WINDOW life AS (PARTITION BY id ORDER BY edited_at NULLS FIRST)
