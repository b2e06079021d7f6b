WITH pairs AS (
    SELECT report_id, site_id,
           lag(report_id) OVER (PARTITION BY site_id ORDER BY saved_at, report_id)
               AS previous_report_id
    FROM (${readable_reports})
    QUALIFY previous_report_id IS NOT NULL
), routes AS (
    SELECT report_id, origin, destination, coalesce(sum(migrants), 0)::BIGINT AS migrants
    FROM (${read_report_flows})
    WHERE origin IS NOT NULL AND destination IS NOT NULL
    GROUP BY 1, 2, 3
), earlier AS (
    SELECT p.*, origin, destination, migrants AS old_migrants
    FROM pairs p JOIN routes r ON r.report_id = p.previous_report_id
), later AS (
    SELECT p.*, origin, destination, migrants AS new_migrants
    FROM pairs p JOIN routes r ON r.report_id = p.report_id
)
SELECT report_id, origin, destination, site_id, previous_report_id,
       CASE WHEN old_migrants IS NULL THEN 'added' WHEN new_migrants IS NULL THEN 'removed'
            ELSE 'resized' END AS change,
       old_migrants, new_migrants
FROM earlier FULL JOIN later USING (report_id, site_id, previous_report_id, origin, destination)
WHERE old_migrants IS DISTINCT FROM new_migrants
