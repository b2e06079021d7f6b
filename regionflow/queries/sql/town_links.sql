-- Work routes between different towns that carry more than nobody.
SELECT origin_town_id, dest_town_id, sum(persons)::BIGINT AS migrants
FROM (${work_records})
WHERE origin_town_id <> dest_town_id
GROUP BY 1, 2
HAVING sum(persons) > 0
