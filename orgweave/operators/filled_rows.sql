-- filled: the master rows that can be compared, because no field is null or empty.
filled AS (SELECT * FROM master_records WHERE '' NOT IN (entity, address, city, zipcode))
