WITH dated AS (${dated_postings}), grid AS (
    SELECT state, unnest((SELECT list(DISTINCT day) FROM dated)) AS day
    FROM (SELECT DISTINCT state FROM dated WHERE state IS NOT NULL)
), daily AS (
    SELECT state, day, count(title) AS openings
    FROM grid LEFT JOIN dated USING (state, day)
    GROUP BY state, day
)
SELECT d.state, d.day, d.openings, sum(e.openings) FILTER (e.day > d.day - 7) / 7 AS avg_7d,
       d.openings - max(e.openings) FILTER (e.day = d.day - 7) AS week_change
FROM daily d JOIN daily e ON e.state = d.state AND e.day BETWEEN d.day - 7 AND d.day
GROUP BY 1, 2, 3
