WITH routes AS (
    SELECT run_id, origin, destination, coalesce(sum(persons), 0)::BIGINT AS migrants
    FROM (${run_moves})
    WHERE origin IS NOT NULL AND destination IS NOT NULL
    GROUP BY ALL
), openings AS (
    SELECT run_id, state, count(title) AS job_openings FROM (${run_postings}) GROUP BY ALL
)
SELECT r.*, ${flow_measures}
FROM routes r
LEFT JOIN openings d ON d.run_id = r.run_id AND d.state = r.destination
LEFT JOIN openings o ON o.run_id = r.run_id AND o.state = r.origin
