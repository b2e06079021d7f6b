SELECT r.run_id, site_id, count(page) AS requests,
       count(page) FILTER (status IS NULL OR status >= 400) AS failures,
       count(DISTINCT state) AS states, max(fetched_at) AS last_request_at,
       CASE WHEN requests = 0 THEN 'silent' WHEN failures * 10 >= requests THEN 'failing'
            ELSE 'healthy' END AS health
FROM refresh_runs r
LEFT JOIN (SELECT DISTINCT * FROM api_pages) p ON p.run_id = r.run_id
    AND fetched_at BETWEEN started_at AND started_at + INTERVAL 1 HOUR
WHERE has_credentials
GROUP BY 1, 2
