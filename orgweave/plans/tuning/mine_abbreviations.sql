WITH
-- include: operators/labelled_pairs.sql
word_pairs AS (
    SELECT id_1, id_2, is_match, unnest(words_1) AS one, unnest(words_2) AS other
    FROM (
        SELECT *, regexp_extract_all(l.address, '[^ ]+') AS words_1, regexp_extract_all(r.address, '[^ ]+') AS words_2
        FROM labelled
    )
    WHERE len(words_1) = len(words_2)
),
differences AS (SELECT * FROM word_pairs WHERE one <> other QUALIFY count(*) OVER (PARTITION BY id_1, id_2) = 1)
SELECT if(length(one) < length(other), one, other) AS short_word,
    if(length(one) < length(other), other, one) AS long_word,
    count(*) FILTER (is_match) AS matches, count(*) FILTER (NOT is_match) AS non_matches,
    avg(is_match::INT) AS confidence
FROM differences WHERE regexp_full_match(one || other, '[A-Z]+') AND length(one) <> length(other)
GROUP BY ALL HAVING matches >= 2
