WITH RECURSIVE
-- include: sources/source_rows.sql
-- include: functions/rule_results.sql
changes AS (
    SELECT field, p.step, unnest(texts) AS text,
        unnest(string_split(q.page, chr(10))) <> unnest(string_split(p.page, chr(10))) AS is_hit
    FROM field_texts JOIN text_pages p USING (field) JOIN text_pages q USING (field)
    WHERE q.step = p.step - 1
),
hits AS (
    SELECT field AS applies_to, step, text
    FROM (SELECT unnest(['entity', 'address']) AS field, unnest([plain_entity, plain_address]) AS text FROM plain)
    JOIN changes USING (field, text) WHERE is_hit
)
SELECT rule_no, applies_to, count(text) AS rows_hit, count(DISTINCT text) AS values_hit
FROM rewrite_steps LEFT JOIN hits USING (applies_to, step) GROUP BY ALL
