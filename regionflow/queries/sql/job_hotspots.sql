SELECT state, count(*) AS total_openings
FROM job_postings
WHERE state IS NOT NULL AND category IS NOT NULL
GROUP BY state
