WITH RECURSIVE
-- include: sources/source_rows.sql
-- include: functions/rule_results.sql
SELECT plain_entity AS entity, clean_entity, plain_address AS address, clean_address,
    plain_city AS city, plain_zipcode AS zipcode, file_name
FROM ruled
