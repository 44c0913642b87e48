WITH RECURSIVE
-- include: operators/filled_rows.sql
-- include: operators/linked_clusters.sql
SELECT * FROM golden
