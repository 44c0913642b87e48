WITH RECURSIVE plain AS (
    SELECT *,
        if(regexp_matches(entity, '[^A-Z0-9 ]'), NULL, entity) AS plain_entity,
        if(regexp_matches(address, '[^A-Z0-9 ]'), NULL, address) AS plain_address
    FROM master_records
),
-- include: functions/ruled_text.sql
renewed AS (
    SELECT *,
        if(plain_entity IS NULL, entity, nullif(trim(clean_entity), '')) AS new_entity,
        if(plain_address IS NULL, address, nullif(trim(clean_address), '')) AS new_address
    FROM ruled
)
SELECT min(id) AS id, new_entity AS entity, new_address AS address, city, zipcode, file_name, count(*) AS members,
    count(*) FILTER (r.entity IS DISTINCT FROM new_entity OR r.address IS DISTINCT FROM new_address) AS rewritten,
    sum(count_occurrences)::BIGINT AS count_occurrences
FROM renewed r
GROUP BY new_entity, new_address, city, zipcode, file_name,
    if((new_entity || new_address || city || zipcode) IS NULL, r.id, NULL)
