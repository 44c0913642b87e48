-- raw: the rows of both sources.
raw AS (
    SELECT name1 AS entity, address1 AS address, city1 AS city, zip1 AS zipcode, 1 AS file_name FROM org_file1
    UNION ALL
    SELECT name2, address2, city2, zip2, 2 FROM org_file2
)
