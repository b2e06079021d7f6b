WITH routes AS (
    SELECT * FROM (${route_totals}) WHERE origin <> destination
), busiest AS (
    SELECT state, (row_number() OVER (ORDER BY sum(migrants) DESC, state))::INTEGER AS place
    FROM (SELECT unnest([origin, destination]) AS state, migrants FROM routes)
    GROUP BY state
    QUALIFY place <= 12
)
SELECT routes.*, o.place AS origin_rank, d.place AS dest_rank
FROM routes JOIN busiest o ON o.state = origin JOIN busiest d ON d.state = destination
