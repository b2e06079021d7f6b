SELECT state, count(*) AS headline_openings,
       if(state IS NULL, 0, count(title)) AS flow_openings,
       if(state IS NULL, 0, count(category)) AS heatmap_openings,
       count(*) - count(DISTINCT sighting_id) AS repeated_rows,
       coalesce(state IN (SELECT unnest([origin, destination]) FROM (${route_totals})), false)
           AS on_route
FROM job_postings
GROUP BY state
