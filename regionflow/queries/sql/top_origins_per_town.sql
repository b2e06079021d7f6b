SELECT dest_town_id,
       (row_number() OVER (town ORDER BY migrants DESC, origin_town_id))::INTEGER AS place,
       origin_town_id, migrants, migrants / sum(migrants) OVER town AS share
FROM (${town_links})
WINDOW town AS (PARTITION BY dest_town_id)
QUALIFY place <= 3
