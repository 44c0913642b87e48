WITH RECURSIVE
-- include: sources/source_rows.sql
-- include: functions/rule_results.sql
SELECT address AS raw_address, plain_address, clean_address, count(*) AS row_count
FROM ruled WHERE plain_address IS NOT NULL GROUP BY ALL
