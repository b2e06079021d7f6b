WITH ends AS (
    SELECT *, unnest(list_distinct([origin, destination])) AS state FROM (${route_totals})
), sums AS (
    SELECT state, sum(if(origin <> state, migrants, 0))::BIGINT AS inflow,
           sum(if(destination <> state, migrants, 0))::BIGINT AS outflow,
           sum(if(origin = destination, migrants, 0))::BIGINT AS internal
    FROM ends
    GROUP BY state
)
SELECT sums.*, inflow - outflow AS net, coalesce(o.job_openings, 0) AS job_openings,
       inflow / (coalesce(o.job_openings, 0) + 1) AS inflow_per_opening
FROM sums LEFT JOIN (${openings_by_state}) o USING (state)
