WITH RECURSIVE
-- include: plans/building/batch_rows.sql
SELECT * FROM batches
