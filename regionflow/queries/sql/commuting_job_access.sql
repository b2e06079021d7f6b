WITH mapped AS (
    SELECT *, town_id = min(town_id) OVER (PARTITION BY location) AS is_first
    FROM towns
    WHERE isfinite(map_x) AND isfinite(map_y)
), arrivals AS (
    SELECT dest_town_id AS town_id, sum(persons) AS arrived
    FROM (${work_records})
    WHERE persons > 0
    GROUP BY dest_town_id
), places AS (
    SELECT town_id, map_x AS x, map_y AS y, if(is_first, job_openings, 0) AS openings,
           coalesce(arrived, 0) AS migrants
    FROM mapped JOIN (${town_openings}) USING (town_id) LEFT JOIN arrivals USING (town_id)
), reach AS (
    SELECT a.town_id, b.town_id AS other, b.openings, b.migrants
    FROM places a JOIN places b ON (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) < 625
), nearby AS (
    SELECT town_id, count(*) AS nearby_towns, sum(openings)::BIGINT AS nearby_openings,
           sum(migrants)::BIGINT AS nearby_migrants
    FROM reach
    GROUP BY town_id
), access AS (
    SELECT reach.town_id, sum(openings / (nearby_migrants + 1)) AS job_access
    FROM reach JOIN nearby ON nearby.town_id = other
    GROUP BY reach.town_id
)
SELECT * FROM nearby JOIN access USING (town_id)
