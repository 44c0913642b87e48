WITH RECURSIVE
-- include: operators/filled_rows.sql
-- include: operators/linked_clusters.sql
SELECT id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clustered
