WITH RECURSIVE
-- include: operators/first_names_at_place.sql
SELECT entity, address, city, zipcode, file_name, row_num, edit_score::INT AS fuzzy_score
FROM (
    SELECT *, greatest(length(a), length(b), 1) AS longer, 100 * (longer - levenshtein(a, b)) // longer AS edit_score
    FROM ranked WHERE is_pair AND row_num <= 2
)
WHERE row_num = 2 OR edit_score < 70
