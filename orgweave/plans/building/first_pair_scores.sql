WITH RECURSIVE
-- include: operators/first_names_at_place.sql
SELECT address, city, zipcode, file_name, a AS entity_1, b AS entity_2, fuzzy_score
FROM ranked WHERE is_pair AND row_num = 1
