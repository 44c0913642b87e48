-- edited: each master row after all its edits.
edited AS (
    SELECT id,
        coalesce(arg_max(new_entity, turn) FILTER (edit_kind = 'fix'), entity) AS entity,
        coalesce(arg_max(new_address, turn) FILTER (edit_kind = 'fix'), address) AS address,
        coalesce(arg_max(new_city, turn) FILTER (edit_kind = 'fix'), city) AS city,
        coalesce(arg_max(new_zipcode, turn) FILTER (edit_kind = 'fix'), zipcode) AS zipcode,
        coalesce(arg_max(edit_kind = 'close', turn) FILTER (edit_kind <> 'fix'), false) AS is_closed,
        file_name, count_occurrences, count(DISTINCT edit_id) AS edits, max(edited_at) AS last_edited_at
    FROM master_records m
    LEFT JOIN (SELECT *, rank() OVER (ORDER BY edited_at, edit_id) AS turn FROM master_edits)
        ON master_id = id AND edit_kind IN ('fix', 'close', 'reopen')
    GROUP BY id, m.entity, m.address, m.city, m.zipcode, file_name, count_occurrences
)
