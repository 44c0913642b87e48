WITH RECURSIVE
-- include: plans/profiling/block_sizes.sql
SELECT blocking, (2 ** floor(log2(n)))::BIGINT AS size_class, count(*) AS blocks, sum(n)::BIGINT AS row_count,
    sum(n * (n - 1) // 2)::BIGINT AS pairs, max(n) AS largest
FROM sizes GROUP BY ALL
