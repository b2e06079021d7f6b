WITH asked AS (
    SELECT run_id, count(*) AS made, count(*) FILTER (outcome NOT IN ('ok', 'empty')) AS failed,
           max(fetched_at) AS last_fetched_at, sum(listings) AS listed
    FROM (${fetch_job_pages})
    LEFT JOIN (SELECT DISTINCT run_id, state, page, fetched_at FROM api_pages)
        USING (run_id, state, page)
    GROUP BY run_id
), routes AS (
    SELECT run_id, count(DISTINCT (origin, destination)) AS pairs, sum(persons) AS moved,
           count(DISTINCT destination) AS reached
    FROM (${run_moves})
    WHERE origin IS NOT NULL AND destination IS NOT NULL
    GROUP BY run_id
)
SELECT run_id, coalesce(made, 0) AS requests, coalesce(failed, 0) AS failed_requests,
       last_fetched_at, nullif(verdict, 'ok') AS failure,
       CASE WHEN verdict <> 'ok' THEN NULL WHEN has_credentials THEN coalesce(listed, 0)
            ELSE (SELECT count(*) FROM fallback_postings) END::BIGINT AS total_job_openings,
       if(verdict <> 'ok', NULL, coalesce(pairs, 0)) AS total_migration_routes,
       if(verdict <> 'ok', NULL, coalesce(moved, 0))::BIGINT AS total_migrants,
       if(verdict <> 'ok', NULL, coalesce(reached, 0)) AS states_covered
FROM refresh_runs
LEFT JOIN (${census_file_validation}) USING (file_id)
LEFT JOIN asked USING (run_id)
LEFT JOIN routes USING (run_id)
