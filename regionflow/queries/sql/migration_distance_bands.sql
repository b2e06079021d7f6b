WITH placed AS (
    SELECT * FROM towns WHERE isfinite(map_x) AND isfinite(map_y)
), measured AS (
    SELECT m.*, sqrt(pow(o.map_x - d.map_x, 2) + pow(o.map_y - d.map_y, 2)) AS km
    FROM migration_records m
    LEFT JOIN placed o ON o.town_id = origin_town_id
    LEFT JOIN placed d ON d.town_id = dest_town_id
)
SELECT state_of_enumeration AS state,
       coalesce(lower(reason_for_migration), '')
           IN ('work/employment', 'business', 'employment', 'work') AS is_work,
       CASE WHEN km IS NULL THEN 'unknown' WHEN origin_town_id = dest_town_id THEN 'same_town'
            WHEN km < 50 THEN 'under_50' WHEN km < 250 THEN 'under_250'
            WHEN km < 1000 THEN 'under_1000' ELSE 'far' END AS band,
       count(*) AS records, coalesce(sum(persons), 0)::BIGINT AS persons
FROM measured
GROUP BY 1, 2, 3
