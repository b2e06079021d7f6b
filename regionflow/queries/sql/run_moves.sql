-- The work moves of each run: those of its census file, or the fallback.
SELECT run_id, state_of_last_residence AS origin, state_of_enumeration AS destination, persons
FROM refresh_runs JOIN (${load_census}) USING (file_id)
UNION ALL
SELECT run_id, unnest((SELECT list({origin: origin, destination: destination, persons: persons})
                       FROM fallback_routes), recursive := true)
FROM refresh_runs ANTI JOIN census_files USING (file_id)
