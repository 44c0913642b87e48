WITH RECURSIVE
-- include: sources/source_rows.sql
-- include: functions/rule_results.sql
words AS (
    SELECT word, count(*) AS occurrences FROM (SELECT unnest(string_split(clean_address, ' ')) AS word FROM ruled)
    WHERE regexp_full_match(word, '\pL+') GROUP BY word
)
SELECT *, row_number() OVER ranking AS word_no,
    sum(occurrences) OVER ranking / sum(occurrences) OVER () AS cumulative_share
FROM words WINDOW ranking AS (ORDER BY occurrences DESC, word)
