SELECT site_id, report_id, count(*) OVER (PARTITION BY site_id) AS reports,
       strftime(saved_at + INTERVAL 330 MINUTE, '%d %b %Y, %H:%M IST') AS last_updated,
       coalesce(total_job_openings, 0) AS total_job_openings,
       coalesce(total_migration_routes, 0) AS total_migration_routes,
       coalesce(total_migrants, 0) AS total_migrants,
       coalesce(states_covered, 0) AS states_covered
FROM (${report_summaries})
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY saved_at DESC, report_id DESC) = 1
