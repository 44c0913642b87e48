WITH RECURSIVE
-- include: operators/merge_ends.sql
SELECT id, final_id, (list_position(path, final_id) - 1)::INT AS hops,
    sum(count_occurrences) OVER (PARTITION BY final_id)::BIGINT AS total_occurrences
FROM ends
