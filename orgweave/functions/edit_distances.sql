-- distances: the Levenshtein distance of every (a, b) in compared. DuckDB counts bytes, so each
-- character is first swapped for one byte, by its position in the pair's alphabet.
distances AS (
    SELECT a, b, levenshtein(translate(a, alphabet, codes), translate(b, alphabet, codes))::INT AS distance,
        greatest(length(a), length(b)) AS longer
    FROM (
        SELECT a, b, array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS codes,
            if(strlen(a || b) = length(a || b), '', array_to_string(list_distinct(split(a || b, '')), '')) AS alphabet
        FROM (SELECT DISTINCT a, b FROM compared)
    )
)
