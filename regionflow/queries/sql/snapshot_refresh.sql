WITH listed AS (
    SELECT state, count(*) AS found, count(category) AS categorised FROM job_postings GROUP BY state
), arriving AS (
    SELECT destination AS state, count(*) AS routes, sum(migrants) AS people
    FROM (${route_totals})
    GROUP BY destination
)
SELECT state, coalesce(found, 0) AS postings, coalesce(routes, 0) AS routes_in,
       coalesce(people, 0)::BIGINT AS migrants_in, coalesce(categorised, 0) AS report_openings
FROM listed FULL JOIN arriving USING (state)
WHERE state <> ''
