WITH sets AS (
    SELECT *, list_distinct(regexp_extract_all(entity, '[^ ]+')) AS tokens
    FROM (SELECT DISTINCT zipcode, entity FROM master_records)
),
uses AS (SELECT zipcode, entity, len(tokens) AS size, unnest(tokens) AS token FROM sets)
SELECT zipcode, l.entity AS entity_1, r.entity AS entity_2, count(*) / (l.size + r.size - count(*)) AS jaccard
FROM uses l JOIN uses r USING (zipcode, token) WHERE l.entity < r.entity
GROUP BY zipcode, l.entity, r.entity, l.size, r.size HAVING 3 * count(*) >= 2 * (l.size + r.size - count(*))
