-- ends: each master row with the final_id that its merges lead to, and the path there.
pointers AS (
    SELECT master_id, first(into_id ORDER BY edited_at DESC, edit_id DESC) AS target
    FROM master_edits WHERE edit_kind = 'merge' AND master_id <> into_id AND into_id IN (SELECT id FROM master_records)
    GROUP BY master_id
),
-- A walk stops at a row without a pointer, or when it comes to a row for the second time.
walks AS (
    SELECT id, count_occurrences, [id] AS path FROM master_records
    UNION ALL
    SELECT id, count_occurrences, list_append(path, target) FROM walks JOIN pointers ON master_id = path[-1]
    WHERE list_position(path, path[-1]) = len(path)
),
ends AS (
    SELECT *, list_min(path[list_position(path, path[-1]):]) AS final_id
    FROM walks QUALIFY row_number() OVER (PARTITION BY id ORDER BY len(path) DESC) = 1
)
