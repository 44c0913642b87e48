WITH RECURSIVE
-- include: plans/profiling/block_sizes.sql
SELECT blocking, unnest([25, 50, 75, 90, 99]) AS percentile,
    unnest(quantile_disc(n, [0.25, 0.5, 0.75, 0.9, 0.99])) AS block_size, count(*) AS records
FROM (SELECT blocking, n, unnest(range(n)) FROM sizes) GROUP BY blocking
