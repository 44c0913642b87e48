WITH RECURSIVE
-- include: sources/source_rows.sql
-- include: functions/rule_results.sql
SELECT ending, (row_number() OVER (ORDER BY count(*) DESC, ending))::INT AS ending_no,
    count(*) AS row_count, count(DISTINCT plain_entity) AS distinct_names,
    count(*) FILTER (split_part(trim(bare_entity), ' ', -1) = ending) AS rows_left
FROM (SELECT *, split_part(plain_entity, ' ', -1) AS ending FROM ruled WHERE contains(plain_entity, ' '))
GROUP BY ending QUALIFY ending_no <= 100
