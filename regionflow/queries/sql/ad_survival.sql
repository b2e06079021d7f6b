WITH dated AS (${dated_postings}), ads AS (
    SELECT arg_max(category, (fetched_at, sighting_id)) AS category,
           (max(day) - min(day) + 1)::INTEGER AS days,
           max(day) + 3 < (SELECT max(day) FROM dated) AS gone
    FROM dated
    WHERE url <> ''
    GROUP BY url
    HAVING count(dated.category) > 0
), steps AS (
    SELECT category, s.days, count(*) AS at_risk,
           count(*) FILTER (gone AND ads.days = s.days) AS ended
    FROM (SELECT DISTINCT category, days FROM ads) s JOIN ads USING (category)
    WHERE ads.days >= s.days
    GROUP BY category, s.days
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY category ORDER BY days) AS still_listed
FROM steps
