WITH RECURSIVE
-- include: operators/edited_rows.sql
-- include: operators/merge_ends.sql
held AS (SELECT final_id AS id, count(*) AS members, sum(count_occurrences)::BIGINT AS total FROM ends GROUP BY 1)
SELECT id, entity, address, city, zipcode, file_name, is_closed, members, total AS count_occurrences
FROM edited JOIN held USING (id)
