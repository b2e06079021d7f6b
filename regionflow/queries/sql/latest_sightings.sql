-- The latest sighting of each ad.
SELECT * FROM (${dated_postings})
WHERE url <> ''
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, sighting_id DESC) = 1
