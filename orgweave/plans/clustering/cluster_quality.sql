WITH RECURSIVE
-- include: operators/filled_rows.sql
-- include: operators/linked_clusters.sql
-- include: operators/labelled_pairs.sql
classed AS (
    SELECT id, cluster_id, (2 ** floor(log2(members)))::BIGINT AS size_class
    FROM clustered JOIN golden USING (cluster_id)
),
outcomes AS (
    SELECT greatest(x.size_class, y.size_class) AS size_class, is_match, x.cluster_id = y.cluster_id AS is_joined
    FROM labelled JOIN classed x ON x.id = id_1 JOIN classed y ON y.id = id_2
)
SELECT size_class, count(*) AS judged_pairs, count(*) FILTER (is_joined AND is_match) AS rightly_joined,
    count(*) FILTER (is_joined AND NOT is_match) AS wrongly_joined,
    count(*) FILTER (is_match AND NOT is_joined) AS wrongly_apart,
    avg(is_match::INT) FILTER (is_joined) AS "precision", avg(is_joined::INT) FILTER (is_match) AS recall
FROM outcomes GROUP BY size_class
