SELECT day, state, category, count(DISTINCT sighting_id) AS openings,
       count(DISTINCT sighting_id) FILTER (landed_at > fetched_at + INTERVAL 1 HOUR)
           AS late_openings
FROM (${dated_postings})
WHERE state IS NOT NULL AND category IS NOT NULL
GROUP BY day, state, category
