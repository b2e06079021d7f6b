WITH ads AS (
    SELECT state, url, count(*) OVER (PARTITION BY state) AS own
    FROM (SELECT DISTINCT state, url FROM job_postings WHERE url <> '')
)
SELECT a.state AS state_a, b.state AS state_b, count(*) AS shared_ads, a.own AS ads_a,
       b.own AS ads_b, count(*) / (a.own + b.own - count(*)) AS overlap
FROM ads a JOIN ads b ON a.url = b.url AND a.state < b.state
GROUP BY a.state, b.state, a.own, b.own
