-- Every run with credentials searches every requested state.
SELECT run_id, unnest((SELECT list(state) FROM search_states WHERE requested)) AS state
FROM refresh_runs
WHERE has_credentials
