-- ruled: plain, with name and address also after the rules. A field's texts go through the rewrite
-- rules as the lines of one page, so that each pattern is compiled once. The only white space in
-- plain text is the blank, so \s is read as that, which keeps a match from running into the next line.
rewrite_steps AS (SELECT *, row_number() OVER (PARTITION BY applies_to ORDER BY rule_no) AS step FROM rewrite_rules),
field_texts AS MATERIALIZED (
    SELECT field, list(DISTINCT text ORDER BY text) AS texts
    FROM (SELECT unnest(['entity', 'address']) AS field, unnest([plain_entity, plain_address]) AS text FROM plain)
    WHERE text IS NOT NULL
    GROUP BY field
),
text_pages AS (
    SELECT field, 0::BIGINT AS step, array_to_string(texts, chr(10)) AS page FROM field_texts
    UNION ALL
    SELECT field, r.step,
        regexp_replace(page, '(?m)' || replace(regex, '\s', ' '), replace(replacement, '$', '\'), 'g')
    FROM text_pages p JOIN rewrite_steps r ON applies_to = field AND r.step = p.step + 1
),
rewritten AS (
    SELECT field, unnest(texts) AS text, unnest(string_split(page, chr(10))) AS result
    FROM field_texts JOIN (SELECT field, arg_max(page, step) AS page FROM text_pages GROUP BY field) USING (field)
),
brand_steps AS (SELECT *, dense_rank() OVER (ORDER BY pass_no) AS step FROM brand_rules),
brand_trail AS (
    SELECT DISTINCT result AS bare, 0::BIGINT AS step, result AS shown, NULL::BIGINT AS winner, result AS name
    FROM rewritten WHERE field = 'entity'
    UNION ALL
    SELECT bare, t.step + 1, name, min(rule_no), coalesce(arg_min(brand, rule_no), name)
    FROM brand_trail t
    LEFT JOIN brand_steps b ON b.step = t.step + 1 AND contains(name, coalesce(second_needle, ''))
        AND if(match_kind = 'starts', starts_with(name, needle), contains(name, needle))
    WHERE t.step < (SELECT max(step) FROM brand_steps)
    GROUP BY bare, t.step, name
),
branded AS (SELECT bare, arg_max(name, step) AS name, arg_max(winner, step) AS winner FROM brand_trail GROUP BY bare),
ruled AS (
    SELECT
        plain.*, a.result AS clean_address, e.result AS bare_entity, name AS clean_entity, winner AS brand_rule_no
    FROM plain
    LEFT JOIN rewritten a ON a.field = 'address' AND a.text = plain_address
    LEFT JOIN rewritten e ON e.field = 'entity' AND e.text = plain_entity
    LEFT JOIN branded ON bare = e.result
)
