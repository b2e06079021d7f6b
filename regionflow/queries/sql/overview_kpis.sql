SELECT (SELECT count(*) FROM job_postings) AS total_job_openings,
       count(*) AS total_migration_routes,
       coalesce(sum(migrants), 0)::BIGINT AS total_migrants,
       count(DISTINCT destination) AS states_covered
FROM (${route_totals})
