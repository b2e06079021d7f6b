WITH refreshed AS (
    SELECT DISTINCT site_id, (saved_at + INTERVAL 330 MINUTE)::DATE AS day
    FROM (${readable_reports})
), gaps AS (
    SELECT site_id, day + 1 AS first_missed,
           lead(day) OVER (PARTITION BY site_id ORDER BY day) - 1 AS last_missed
    FROM refreshed
    QUALIFY last_missed >= first_missed
)
SELECT g.site_id, first_missed, last_missed,
       (last_missed - first_missed + 1)::INTEGER AS missed_days,
       count(report_id) AS damaged_reports
FROM gaps g
LEFT JOIN report_files r ON r.site_id = g.site_id
    AND (saved_at + INTERVAL 330 MINUTE)::DATE BETWEEN first_missed AND last_missed
GROUP BY 1, 2, 3
