WITH RECURSIVE
-- include: sources/source_rows.sql
-- include: functions/rule_results.sql
wins AS (
    SELECT winner AS rule_no, shown, count(*) AS row_count
    FROM ruled JOIN brand_trail ON bare = bare_entity GROUP BY ALL
)
SELECT rule_no, brand, coalesce(sum(row_count), 0)::BIGINT AS rows_won, count(shown) AS names_won,
    coalesce(sum(row_count) FILTER (
        NOT regexp_matches(shown, '(^|[^\pL\pN])' || regexp_escape(needle) || '($|[^\pL\pN])')
    ), 0)::BIGINT AS rows_inside_word
FROM brand_rules LEFT JOIN wins USING (rule_no) GROUP BY rule_no, brand
