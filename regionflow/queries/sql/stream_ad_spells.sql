WITH sightings AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY url ORDER BY fetched_at)
                           + INTERVAL 72 HOUR AS after_gap
    FROM (SELECT DISTINCT sighting_id, url, fetched_at FROM job_postings WHERE url <> '')
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY url ORDER BY fetched_at) AS spell
    FROM sightings
)
SELECT url, min(fetched_at) AS spell_start, max(fetched_at) AS spell_end, count(*) AS sightings
FROM numbered
GROUP BY url, spell
