WITH RECURSIVE heavy AS (
    SELECT * FROM (${town_links})
    QUALIFY migrants * 20 >= sum(migrants) OVER (PARTITION BY origin_town_id)
), strong AS (
    SELECT unnest([origin_town_id, dest_town_id]) AS town_id,
           unnest([dest_town_id, origin_town_id]) AS neighbour
    FROM heavy JOIN towns o ON o.town_id = origin_town_id JOIN towns d ON d.town_id = dest_town_id
    WHERE sqrt(pow(o.map_x - d.map_x, 2) + pow(o.map_y - d.map_y, 2)) < 50
), reach AS (
    SELECT town_id, town_id AS source FROM (${linked_towns})
    UNION
    SELECT neighbour, source FROM reach JOIN strong USING (town_id) WHERE source < neighbour
)
SELECT town_id, min(source) AS area_id, count(*) OVER (PARTITION BY min(source)) AS area_towns
FROM reach
GROUP BY town_id
