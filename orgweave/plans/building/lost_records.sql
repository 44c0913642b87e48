WITH RECURSIVE
-- include: operators/first_names_at_place.sql
SELECT entity, address, city, zipcode, file_name, 'null_field' AS reason FROM clean WHERE NOT is_complete
UNION ALL
SELECT entity, address, city, zipcode, file_name, CASE
    WHEN b IS NULL THEN 'no_partner'
    WHEN row_num > 2 THEN 'beyond_rank_2'
    WHEN NOT is_pair THEN 'mixed_files'
    WHEN row_num = 1 AND fuzzy_score >= 70 THEN 'merged'
END AS reason
FROM ranked WHERE reason IS NOT NULL
