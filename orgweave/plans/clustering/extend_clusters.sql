WITH RECURSIVE
-- include: operators/filled_rows.sql
-- include: operators/linked_clusters.sql
reached_before AS (
    SELECT id, id AS other FROM filled WHERE file_name = 1
    UNION
    SELECT r.id, id_2 FROM reached_before r JOIN links ON id_1 = other JOIN filled f ON f.id = id_2 WHERE file_name = 1
)
SELECT id, old_cluster_id, cluster_id, count(DISTINCT old_cluster_id) OVER (PARTITION BY cluster_id) AS old_clusters
FROM clustered LEFT JOIN (SELECT id, min(other) AS old_cluster_id FROM reached_before GROUP BY id) USING (id)
