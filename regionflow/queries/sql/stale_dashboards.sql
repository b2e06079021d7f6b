WITH badges AS (
    SELECT page_id, site_id,
           list_max([try_strptime(shown, '%d %b %Y')::DATE FOR shown IN regexp_extract_all(
               html, 'Live · Updated ([0-9]{2} [A-Z][a-z]{2} [0-9]{4})', 1)
               IF NOT ends_with(shown, '0000')]) AS badge_date
    FROM dashboard_pages
), latest AS (
    SELECT site_id, (max(saved_at) + INTERVAL 330 MINUTE)::DATE AS report_date
    FROM (${readable_reports})
    GROUP BY site_id
)
SELECT page_id, site_id, badge_date, report_date,
       (report_date - badge_date)::INTEGER AS days_behind,
       CASE WHEN report_date IS NULL THEN 'no_report' WHEN badge_date IS NULL THEN 'undated'
            WHEN report_date > badge_date THEN 'stale' ELSE 'current' END AS status
FROM badges LEFT JOIN latest USING (site_id)
