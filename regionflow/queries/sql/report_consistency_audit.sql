WITH recounts AS (
    SELECT s.report_id, total_migration_routes AS stated_routes, total_migrants AS stated_migrants,
           states_covered AS stated_states, count(position) AS routes,
           coalesce(sum(f.migrants), 0)::BIGINT AS migrants, count(DISTINCT destination) AS states
    FROM (${report_summaries}) s LEFT JOIN (${read_report_flows}) f USING (report_id)
    GROUP BY 1, 2, 3, 4
)
SELECT report_id,
       CASE WHEN routes IS NULL THEN 'unreadable'
            WHEN stated_routes IS NULL OR stated_migrants IS NULL OR stated_states IS NULL
                THEN 'incomplete'
            WHEN (stated_routes, stated_migrants, stated_states) = (routes, migrants, states)
                THEN 'ok'
            ELSE 'mismatch' END AS verdict,
       stated_routes, stated_migrants, stated_states, routes, migrants, states
FROM report_files LEFT JOIN recounts USING (report_id)
