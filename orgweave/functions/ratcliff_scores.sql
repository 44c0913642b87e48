-- scores: the Ratcliff-Obershelp score of every (a, b) in compared. Each step matches the longest
-- common substring of two pieces and hands on what lies left and right of it.
pieces AS (
    SELECT DISTINCT a, b, a AS x, b AS y, 0::BIGINT AS matched FROM compared WHERE a IS NOT NULL AND b IS NOT NULL
    UNION ALL
    SELECT a, b,
        unnest([left(x, i - 1), substr(x, i + size)]), unnest([left(y, j - 1), substr(y, j + size)]), unnest([size, 0])
    FROM (
        SELECT *, instr(y, substr(x, i, size)) AS j
        FROM (
            SELECT *, list_filter(range(1, length(x) - size + 2), lambda k: contains(y, substr(x, k, size)))[1] AS i
            FROM (
                SELECT *, list_reduce(
                    range(length(x) + 1), lambda best, k: best + contains(y, substr(x, k - best, best + 1))::BIGINT
                ) AS size
                FROM pieces
            )
            WHERE size > 0
        )
    )
),
scores AS (
    SELECT a, b, if(a = b, 100, round_even(100 * (2 * sum(matched)::DOUBLE / length(a || b)), 0))::INT AS score
    FROM pieces GROUP BY a, b
)
