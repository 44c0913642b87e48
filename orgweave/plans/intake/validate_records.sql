WITH
-- include: sources/source_rows.sql
-- include: functions/plain_text.sql
SELECT plain_entity AS entity, plain_address AS address, plain_city AS city, plain_zipcode AS zipcode, file_name, CASE
    WHEN ('' IN (plain_entity, plain_address, plain_city, plain_zipcode)) IS NOT false THEN 'missing_field'
    WHEN NOT regexp_full_match(plain_zipcode, '[0-9]{5}') OR plain_zipcode = '00000' THEN 'bad_zip'
    WHEN z.zipcode IS NULL THEN 'unknown_zip'
    WHEN plain_city = z.city OR list_contains(other_cities, plain_city) THEN 'ok'
    ELSE 'wrong_city'
END AS verdict
FROM plain LEFT JOIN zip_directory z ON z.zipcode = plain_zipcode
