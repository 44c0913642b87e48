-- include: sources/source_rows.sql
-- include: operators/clean_records.sql
gaps AS (SELECT *, [entity, address, city, zipcode] AS fields FROM stored WHERE list_count(fields) = 3),
donors AS (
    SELECT fields, count(DISTINCT value) AS donor_values, if(donor_values = 1, min(value), NULL) AS donation
    FROM (
        SELECT fields, [m.entity, m.address, m.city, m.zipcode][list_position(fields, NULL)] AS value
        FROM gaps g JOIN master_records m
            ON (g.entity IS NULL OR g.entity = m.entity) AND (g.address IS NULL OR g.address = m.address)
            AND (g.city IS NULL OR g.city = m.city) AND (g.zipcode IS NULL OR g.zipcode = m.zipcode)
    )
    WHERE value <> '' GROUP BY fields
),
-- attempts: each record that lacks one field, filled in where the master offers exactly one value.
attempts AS (
    SELECT coalesce(entity, donation) AS entity, coalesce(address, donation) AS address,
        coalesce(city, donation) AS city, coalesce(zipcode, donation) AS zipcode, file_name,
        ['entity', 'address', 'city', 'zipcode'][list_position(fields, NULL)] AS null_column,
        coalesce(d.donor_values, 0) AS donor_values,
        CASE WHEN d.donor_values = 1 THEN 'repaired' WHEN d.donor_values > 1 THEN 'ambiguous'
            ELSE 'no_match' END AS status
    FROM gaps LEFT JOIN donors d USING (fields)
)
