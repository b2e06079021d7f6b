WITH openings AS (
    SELECT day, state, count(title) AS job_openings FROM (${dated_postings}) GROUP BY day, state
), routes AS (
    SELECT day, state_of_last_residence AS origin, state_of_enumeration AS destination,
           coalesce(sum(persons), 0)::BIGINT AS migrants
    FROM (SELECT DISTINCT day FROM openings) JOIN (${work_records}) ON received_on <= day
    WHERE state_of_last_residence IS NOT NULL AND state_of_enumeration IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT r.*, ${flow_measures}
FROM routes r
LEFT JOIN openings d ON d.day = r.day AND d.state = r.destination
LEFT JOIN openings o ON o.day = r.day AND o.state = r.origin
