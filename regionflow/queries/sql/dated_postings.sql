-- The postings with their local day and, if they are priced, their pay.
SELECT *, (fetched_at + INTERVAL 330 MINUTE)::DATE AS day,
       CASE WHEN isfinite(salary_min) AND isfinite(salary_max)
                 AND salary_min > 0 AND salary_min <= salary_max
            THEN (salary_min + salary_max) / 2 END AS pay
FROM job_postings
