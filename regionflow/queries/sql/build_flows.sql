WITH openings AS (${openings_by_state})
SELECT r.*, ${flow_measures}
FROM (${route_totals}) r
LEFT JOIN openings d ON d.state = r.destination
LEFT JOIN openings o ON o.state = r.origin
