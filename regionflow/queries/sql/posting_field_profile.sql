WITH dated AS (${dated_postings}), fields AS (
    SELECT day, field, value IS NULL AS is_null,
           value = if(field = 'category', 'Other', '') AS is_default, length(value) AS length
    FROM dated UNPIVOT INCLUDE NULLS
        (value FOR field IN (title, company, location, category, created, url))
    UNION ALL
    SELECT day, field, value IS NULL, value = 0, NULL
    FROM dated UNPIVOT INCLUDE NULLS (value FOR field IN (salary_min, salary_max))
)
SELECT day, field, count(*) AS postings, count(*) FILTER (is_null) AS nulls,
       count(*) FILTER (is_default) AS defaults, max(length)::INTEGER AS max_length
FROM fields
GROUP BY day, field
