WITH searches AS (
    SELECT run_id, state, (count(*) FILTER (kept))::INTEGER AS pages_kept, list(page) AS landed
    FROM (${board_responses})
    GROUP BY run_id, state
), ads AS (
    SELECT run_id, state, count(*) AS found, count(title) AS titled
    FROM (${ingest_postings})
    GROUP BY run_id, state
)
SELECT run_id, state, pages_kept, coalesce(found, 0) AS listings,
       coalesce(titled, 0) AS job_openings,
       CASE WHEN pages_kept = 5 THEN 'capped'
            WHEN list_contains(landed, pages_kept + 1) THEN 'stopped' ELSE 'waiting' END AS progress
FROM searches LEFT JOIN ads USING (run_id, state)
