WITH RECURSIVE
-- include: sources/source_rows.sql
-- include: functions/plain_text.sql
steps AS (
    SELECT plain_entity AS plain_name, plain_entity AS stripped_name, 0 AS words_removed, count(*) AS row_count
    FROM plain WHERE plain_entity <> '' GROUP BY plain_entity
    UNION ALL
    SELECT plain_name, regexp_replace(stripped_name, ' +[^ ]+$', ''), words_removed + 1, row_count
    FROM steps WHERE regexp_matches(stripped_name, ' (INC|LLC|CORP|CORPORATION|INCORPORATED|LTD|CO|COMPANY)$')
)
SELECT * FROM steps QUALIFY words_removed = max(words_removed) OVER (PARTITION BY plain_name)
