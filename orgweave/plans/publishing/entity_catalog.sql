WITH located AS (
    SELECT m.*, state_code, sum(count_occurrences) OVER (PARTITION BY entity, address, m.city, zipcode) AS n
    FROM master_records m LEFT JOIN zip_directory USING (zipcode) WHERE '' NOT IN (entity, address, m.city, zipcode)
)
SELECT entity, count(DISTINCT [address, city, zipcode]) AS places, sum(count_occurrences)::BIGINT AS occurrences,
    list_sort(list_distinct(list(file_name))) AS sources, list_sort(list_distinct(list(state_code))) AS states,
    first(address ORDER BY n DESC, zipcode, city, address) AS main_address,
    first(city ORDER BY n DESC, zipcode, city, address) AS main_city,
    first(zipcode ORDER BY n DESC, zipcode, city, address) AS main_zipcode
FROM located GROUP BY entity
