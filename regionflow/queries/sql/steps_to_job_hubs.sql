WITH RECURSIVE links AS (${town_links}), hubs AS (
    SELECT town_id FROM (${town_openings})
    WHERE job_openings > 0
    ORDER BY job_openings DESC, town_id
    LIMIT 10
), reached (town_id, hops, hub_id) USING KEY (town_id) AS (
    SELECT town_id, 0, town_id FROM hubs
    UNION ALL
    SELECT origin_town_id, min(hops) + 1, min(hub_id)
    FROM reached JOIN links ON dest_town_id = town_id
    WHERE origin_town_id NOT IN (SELECT town_id FROM recurring.reached)
    GROUP BY origin_town_id
)
SELECT town_id, hops, hub_id FROM towns LEFT JOIN reached USING (town_id)
