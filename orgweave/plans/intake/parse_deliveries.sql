-- Each step takes one field off the front of a line.
WITH RECURSIVE steps AS (
    SELECT *, line_text || ',' AS rest, []::VARCHAR[] AS fields
    FROM csv_lines WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
    UNION ALL
    SELECT file_id, line_no, file_name, line_text, substr(rest, length(field) + 1),
        list_append(fields, if(field[1] = '"', regexp_replace(field[2:-3], '\\(["\\])', '\1', 'g'), field[:-2]))
    FROM (SELECT *, regexp_extract(rest, '(?s)^("([^"\\]|\\.)*"|([^",][^,]*)?),') AS field FROM steps)
    WHERE field <> ''
),
parsed AS (
    SELECT *, [if(rest = '' AND field NOT IN ('NAN', 'nan', '', ' '), field, NULL) FOR field IN fields] AS given
    FROM steps QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY length(rest)) = 1
)
SELECT file_id, line_no, file_name, given[1] AS entity, given[2] AS address, given[3] AS city, given[4] AS zipcode, CASE
    WHEN rest <> '' THEN 'bad_quote'
    WHEN line_text IN ('name1,address1,city1,zip1', 'name2,address2,city2,zip2') THEN 'header'
    WHEN len(fields) < 4 THEN 'short'
    WHEN len(fields) > 4 THEN 'long'
    ELSE 'ok'
END AS status
FROM parsed
