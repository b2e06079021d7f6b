WITH routes AS (
    SELECT origin_town_id, dest_town_id, coalesce(sum(persons), 0)::BIGINT AS migrants
    FROM (${work_records})
    WHERE origin_town_id IS NOT NULL AND dest_town_id IS NOT NULL
    GROUP BY 1, 2
), openings AS (${town_openings})
SELECT r.*, ${flow_measures}
FROM routes r
LEFT JOIN openings d ON d.town_id = r.dest_town_id
LEFT JOIN openings o ON o.town_id = r.origin_town_id
