WITH sightings AS (
    SELECT *, row_number() OVER ad AS number, count(*) OVER (PARTITION BY url) AS seen,
           (title, category, salary_min, salary_max)
               IS DISTINCT FROM lag((title, category, salary_min, salary_max)) OVER ad AS changed
    FROM (SELECT DISTINCT * FROM job_postings WHERE url <> '')
    WINDOW ad AS (PARTITION BY url ORDER BY fetched_at, sighting_id)
)
SELECT url, (row_number() OVER starts)::INTEGER AS version, title, category, salary_min, salary_max,
       fetched_at AS valid_from, lead(fetched_at) OVER starts AS valid_to,
       coalesce(lead(number) OVER starts, seen + 1) - number AS sightings
FROM sightings
WHERE changed
WINDOW starts AS (PARTITION BY url ORDER BY number)
