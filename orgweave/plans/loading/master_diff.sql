WITH RECURSIVE
-- include: sources/source_rows.sql
-- include: operators/clean_records.sql
delivered AS (SELECT entity, address, city, zipcode, file_name, count(*) AS n FROM stored GROUP BY ALL),
held AS (
    SELECT entity, address, city, zipcode, file_name, min(id) AS master_id, sum(count_occurrences) AS occurrences
    FROM master_records GROUP BY ALL
)
SELECT entity, address, city, zipcode, file_name, coalesce(n, 0) AS delivered_rows, master_id,
    coalesce(occurrences, 0)::BIGINT AS master_occurrences,
    CASE WHEN master_id IS NULL THEN 'added' WHEN n IS NULL THEN 'missing' ELSE 'confirmed' END AS status
FROM delivered FULL JOIN held USING (entity, address, city, zipcode, file_name)
WHERE (entity || address || city || zipcode) IS NOT NULL
