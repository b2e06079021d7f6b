-- The postings of each run: its own, or the fallback.
SELECT run_id, state, title, category
FROM refresh_runs JOIN (${ingest_postings}) USING (run_id)
WHERE has_credentials
UNION ALL
SELECT run_id, unnest((SELECT list({state: state, title: title, category: category})
                       FROM fallback_postings), recursive := true)
FROM refresh_runs
WHERE NOT has_credentials
