WITH counted AS (
    SELECT a.state, migrants, count(title) AS openings,
           count(DISTINCT nullif(url, ''))
               + count(DISTINCT sighting_id) FILTER (coalesce(url, '') = '') AS distinct_ads
    FROM (${work_arrivals}) a LEFT JOIN job_postings p ON p.state = a.state AND title IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, migrants / (openings + 1) AS raw_pressure, migrants / (distinct_ads + 1) AS ad_pressure
FROM counted
