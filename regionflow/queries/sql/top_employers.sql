WITH employers AS (
    SELECT state, lower(trim(company, ' ')) AS employer, count(DISTINCT url) AS ads
    FROM job_postings
    WHERE state IS NOT NULL AND url <> '' AND trim(company, ' ') <> ''
    GROUP BY 1, 2
), shares AS (
    SELECT *, ads / sum(ads) OVER (PARTITION BY state) AS share FROM employers
)
SELECT state,
       (row_number() OVER (PARTITION BY state ORDER BY ads DESC, employer))::INTEGER AS place,
       employer, ads, share, sum(share * share) OVER (PARTITION BY state) AS concentration
FROM shares
QUALIFY place <= 5
