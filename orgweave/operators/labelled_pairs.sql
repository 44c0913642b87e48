-- labelled: each judged pair of existing master rows, l and r, with its latest verdict.
labelled AS (
    SELECT l.id AS id_1, r.id AS id_2, is_match, l, r
    FROM pair_reviews v
    JOIN master_records l ON l.id = least(v.id_1, v.id_2)
    JOIN master_records r ON r.id = greatest(v.id_1, v.id_2)
    WHERE is_match IS NOT NULL AND l.id <> r.id
    QUALIFY row_number() OVER (PARTITION BY l.id, r.id ORDER BY reviewed_at DESC, review_id DESC) = 1
)
