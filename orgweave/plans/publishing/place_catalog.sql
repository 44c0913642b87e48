WITH names AS (
    SELECT address, city, zipcode, entity, sum(count_occurrences) AS n,
        sum(if(file_name = 1, count_occurrences, 0)) AS n_1, sum(if(file_name = 2, count_occurrences, 0)) AS n_2
    FROM master_records WHERE '' NOT IN (entity, address, city, zipcode) GROUP BY ALL
)
SELECT address, city, zipcode, list(entity ORDER BY entity) AS entities,
    sum(n_1)::BIGINT AS occurrences_1, sum(n_2)::BIGINT AS occurrences_2,
    first(entity ORDER BY n DESC, length(entity) DESC, entity) AS main_entity
FROM names GROUP BY ALL
