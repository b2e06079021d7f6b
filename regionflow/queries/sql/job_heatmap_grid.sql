WITH places AS (
    SELECT town_id, location, map_x, map_y
    FROM towns
    WHERE isfinite(map_x) AND isfinite(map_y)
    QUALIFY town_id = min(town_id) OVER (PARTITION BY location)
), placed AS (
    SELECT *, unnest([25, 100, 400]) AS cell_km
    FROM job_postings JOIN places USING (location)
    WHERE category IS NOT NULL
)
SELECT cell_km, floor(map_x / cell_km)::BIGINT AS cell_x, floor(map_y / cell_km)::BIGINT AS cell_y,
       category, count(*) AS openings, count(DISTINCT town_id) AS towns
FROM placed
GROUP BY 1, 2, 3, 4
