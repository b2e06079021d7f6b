WITH repairs AS (
    SELECT spelling, state FROM (${state_name_matching}) WHERE state IS NOT NULL
), routes AS (
    SELECT a.state AS origin, b.state AS destination, coalesce(sum(persons), 0)::BIGINT AS migrants,
           coalesce(sum(persons) FILTER (a.state <> a.spelling OR b.state <> b.spelling), 0)::BIGINT
               AS repaired_migrants
    FROM (${work_records})
    JOIN repairs a ON a.spelling = state_of_last_residence
    JOIN repairs b ON b.spelling = state_of_enumeration
    GROUP BY 1, 2
), openings AS (${openings_by_state})
SELECT origin, destination, migrants, ${flow_measures}, repaired_migrants
FROM routes r
LEFT JOIN openings d ON d.state = r.destination
LEFT JOIN openings o ON o.state = r.origin
