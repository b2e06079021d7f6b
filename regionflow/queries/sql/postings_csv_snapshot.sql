SELECT nullif(title, '') AS title, nullif(company, '') AS company,
       nullif(location, '') AS location, nullif(state, '') AS state,
       nullif(category, '') AS category, salary_min, salary_max,
       nullif(created, '') AS created, nullif(url, '') AS url
FROM job_postings
