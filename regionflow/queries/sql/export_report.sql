WITH entries AS (
    SELECT 'summary' AS section, unnest(range(4)) AS position,
           unnest(['total_job_openings', 'total_migration_routes', 'total_migrants',
                   'states_covered']) AS label,
           NULL::VARCHAR AS detail,
           unnest([total_job_openings, total_migration_routes, total_migrants, states_covered])
               AS amount
    FROM (${overview_kpis})
    UNION ALL
    SELECT 'migration_flows', row_number() OVER (ORDER BY migrants DESC, origin, destination) - 1,
           origin, destination, migrants
    FROM (${route_totals})
    UNION ALL
    SELECT 'job_openings_by_state', row_number() OVER (ORDER BY count DESC, state, category) - 1,
           state, category, count
    FROM (${openings_by_state_category})
)
SELECT section, position::INTEGER AS position, label, detail, amount,
       '2026-04-30T20:30:00.000000' AS generated_at
FROM entries
