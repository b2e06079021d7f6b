-- Postings per state and category.
SELECT state, category, count(*) AS count
FROM job_postings
WHERE state IS NOT NULL AND category IS NOT NULL
GROUP BY state, category
