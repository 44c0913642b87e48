WITH RECURSIVE
-- include: plans/loading/repair_attempts.sql
SELECT * FROM attempts
