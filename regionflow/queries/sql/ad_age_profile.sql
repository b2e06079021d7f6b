WITH aged AS (
    SELECT state, fetched_at::DATE - CASE
        WHEN regexp_matches(created, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND created NOT LIKE '0000%'
        THEN try_cast(left(created, 10) AS DATE) END AS age
    FROM job_postings
)
SELECT state,
       CASE WHEN age < 0 THEN 'future' WHEN age <= 7 THEN 'fresh' WHEN age <= 30 THEN 'recent'
            WHEN age > 30 THEN 'stale' ELSE 'unknown' END AS band,
       count(*) AS postings, count(*) / sum(count(*)) OVER (PARTITION BY state) AS share,
       avg(age) AS mean_age
FROM aged
GROUP BY 1, 2
