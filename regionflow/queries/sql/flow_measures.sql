-- The columns that score a route r, given the openings d at its destination and o at its origin.
coalesce(d.job_openings, 0) AS dest_job_openings,
coalesce(o.job_openings, 0) AS origin_job_openings,
round_even(r.migrants::DOUBLE / (coalesce(d.job_openings, 0) + 1) * 100, 0) / 100
    AS migration_pressure,
CASE WHEN r.migrants >= 1000000 THEN 'high' WHEN r.migrants >= 300000 THEN 'medium' ELSE 'low' END
    AS volume_category
