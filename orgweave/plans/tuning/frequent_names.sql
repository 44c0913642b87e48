WITH RECURSIVE
-- include: sources/source_rows.sql
-- include: functions/rule_results.sql
frequent AS (
    SELECT trim(bare_entity) AS entity, count(*) AS row_count, count(DISTINCT ruled.entity) AS raw_spellings
    FROM ruled WHERE trim(bare_entity) <> '' GROUP BY 1 HAVING row_count > 200
)
SELECT *, EXISTS (
    SELECT * FROM brand_rules WHERE contains(entity, coalesce(second_needle, ''))
        AND if(match_kind = 'starts', starts_with(entity, needle), contains(entity, needle))
) AS has_brand_rule
FROM frequent
