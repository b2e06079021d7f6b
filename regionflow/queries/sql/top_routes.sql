SELECT (row_number() OVER (ORDER BY migrants DESC, origin, destination))::INTEGER AS place,
       origin, destination, migrants, dest_job_openings, migration_pressure
FROM (${build_flows})
QUALIFY place <= 10
