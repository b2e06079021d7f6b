SELECT origin_town_id, dest_town_id, sum(persons)::BIGINT AS migrants,
       (sum(sum(persons)) OVER ())::BIGINT AS total_migrants
FROM (${work_records})
WHERE origin_town_id IS NOT NULL AND dest_town_id IS NOT NULL AND persons > 0
GROUP BY 1, 2
QUALIFY migrants * 1000 >= total_migrants
