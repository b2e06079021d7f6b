-- Postings with a title, per state.
SELECT state, count(title) AS job_openings FROM job_postings WHERE state IS NOT NULL GROUP BY state
