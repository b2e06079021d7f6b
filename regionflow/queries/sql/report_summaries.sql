-- The whole numbers that each readable report's summary states.
SELECT report_id, site_id, saved_at,
       try_cast(regexp_extract(summary -> '$.total_job_openings', '^(-?\d+)(\.0+)?$', 1) AS BIGINT)
           AS total_job_openings,
       try_cast(regexp_extract(summary -> '$.total_migration_routes', '^(-?\d+)(\.0+)?$', 1)
                AS BIGINT) AS total_migration_routes,
       try_cast(regexp_extract(summary -> '$.total_migrants', '^(-?\d+)(\.0+)?$', 1) AS BIGINT)
           AS total_migrants,
       try_cast(regexp_extract(summary -> '$.states_covered', '^(-?\d+)(\.0+)?$', 1) AS BIGINT)
           AS states_covered
FROM (SELECT *, doc -> '$.summary' AS summary FROM (${readable_reports}))
