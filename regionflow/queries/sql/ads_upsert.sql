WITH spans AS (
    SELECT url, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
           count(DISTINCT sighting_id) AS sightings
    FROM job_postings
    GROUP BY url
)
SELECT url, state, title, company, category, salary_min, salary_max,
       first_seen, last_seen, sightings
FROM (${latest_sightings}) JOIN spans USING (url)
