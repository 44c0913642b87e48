WITH RECURSIVE
-- include: sources/source_rows.sql
-- include: functions/rule_results.sql
journeys AS (
    SELECT [
        [entity, address, city, zipcode],
        [if(field IN ('NAN', 'nan', '', ' '), NULL, field) FOR field IN [entity, address, city, zipcode]],
        [plain_entity, plain_address, plain_city, plain_zipcode],
        [plain_entity, clean_address, plain_city, plain_zipcode],
        [bare_entity, clean_address, plain_city, plain_zipcode],
        [clean_entity, clean_address, plain_city, plain_zipcode]
    ] AS forms
    FROM ruled
),
stages AS (SELECT unnest([1, 2, 3, 4, 5]) AS stage_no, unnest(forms[:5]) AS old, unnest(forms[2:]) AS new FROM journeys)
SELECT stage_no, count(*) FILTER (old IS DISTINCT FROM new) AS changed_rows,
    count(DISTINCT new[1]) FILTER (list_count(new) = 4) AS entities,
    count(DISTINCT new[2:]) FILTER (list_count(new) = 4) AS places,
    count(DISTINCT new) FILTER (list_count(new) = 4) AS records
FROM unnest([1, 2, 3, 4, 5]) s(stage_no) LEFT JOIN stages USING (stage_no) GROUP BY stage_no
