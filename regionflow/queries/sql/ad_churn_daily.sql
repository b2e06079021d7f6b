WITH snapshots AS (
    SELECT state, day, list(DISTINCT url) AS ads
    FROM (${dated_postings})
    WHERE url <> '' AND state IS NOT NULL
    GROUP BY state, day
), grid AS (
    SELECT state, unnest((SELECT list(DISTINCT day) FROM snapshots)) AS day
    FROM (SELECT DISTINCT state FROM snapshots)
), compared AS (
    SELECT state, day, coalesce(ads, []) AS today,
           coalesce(lag(ads) OVER (PARTITION BY state ORDER BY day), []) AS earlier
    FROM grid LEFT JOIN snapshots USING (state, day)
)
SELECT state, day, len(today) AS active, len(list_intersect(today, earlier)) AS kept,
       active - kept AS appeared, len(earlier) - kept AS vanished
FROM compared
