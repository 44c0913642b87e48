WITH RECURSIVE
-- include: sources/source_rows.sql
-- include: functions/rule_results.sql
SELECT entity AS raw_name, bare_entity AS stripped_name, clean_entity, brand_rule_no, count(*) AS row_count
FROM ruled WHERE plain_entity IS NOT NULL GROUP BY ALL
