-- The work migrants that each state receives.
SELECT destination AS state, sum(migrants)::BIGINT AS migrants
FROM (${route_totals})
GROUP BY destination
