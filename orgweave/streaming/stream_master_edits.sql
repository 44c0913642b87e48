WITH
-- include: operators/edited_rows.sql
SELECT id, entity, address, city, zipcode, is_closed, edits, last_edited_at FROM edited WHERE edits > 0
