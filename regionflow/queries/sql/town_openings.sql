-- Postings with a title at each town's location.
SELECT town_id, count(title) AS job_openings
FROM towns LEFT JOIN job_postings USING (location)
GROUP BY town_id
