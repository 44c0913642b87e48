WITH RECURSIVE
-- include: operators/counted_records.sql
SELECT entity, address, city, zipcode, file_name,
    count(*) OVER (PARTITION BY entity, city, zipcode, file_name) AS group_addresses,
    (row_number() OVER (PARTITION BY entity, city, zipcode, file_name, copies ORDER BY address))::INT AS address_no
FROM counted
QUALIFY copies = 1 AND name_rows > 1
