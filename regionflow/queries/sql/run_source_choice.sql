WITH listed AS (
    SELECT run_id, count(*) AS found FROM (${run_postings}) GROUP BY run_id
), moved AS (
    SELECT run_id, count(*) AS loaded, sum(persons) AS people FROM (${run_moves}) GROUP BY run_id
)
SELECT run_id, if(has_credentials, 'live', 'fallback') AS postings_source,
       coalesce(found, 0) AS postings,
       CASE WHEN verdict IS NULL THEN 'fallback' WHEN verdict = 'ok' THEN 'file'
            ELSE 'rejected' END AS census_source,
       if(verdict <> 'ok', NULL, coalesce(loaded, 0)) AS moves,
       if(verdict <> 'ok', NULL, coalesce(people, 0))::BIGINT AS persons
FROM refresh_runs
LEFT JOIN (${census_file_validation}) USING (file_id)
LEFT JOIN listed USING (run_id)
LEFT JOIN moved USING (run_id)
