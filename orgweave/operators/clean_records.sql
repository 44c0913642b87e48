-- include: functions/rule_results.sql
-- clean: the records after all rules. stored: the same as the master holds them.
clean AS (
    SELECT * REPLACE (clean_entity AS entity, clean_address AS address, plain_city AS city, plain_zipcode AS zipcode),
        entity AS raw_name, address AS raw_address, city AS raw_city, zipcode AS raw_zip,
        (clean_entity || clean_address || plain_city || plain_zipcode) IS NOT NULL AS is_complete
    FROM ruled
),
stored AS (
    SELECT * REPLACE (
        nullif(trim(entity), '') AS entity, nullif(trim(address), '') AS address,
        nullif(trim(city), '') AS city, nullif(trim(zipcode), '') AS zipcode,
        is_complete AND '' NOT IN (trim(entity), trim(address), trim(city), trim(zipcode)) AS is_complete
    )
    FROM clean
)
