WITH RECURSIVE
-- include: operators/routed_records.sql
SELECT record_id, decision, master_id, score FROM routed
