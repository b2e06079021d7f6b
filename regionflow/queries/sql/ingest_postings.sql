WITH ads AS (
    SELECT run_id, state, page, unnest(range(listings))::INTEGER AS position,
           unnest(json_extract(doc, '$.results[*]')) AS ad
    FROM (${board_responses})
    WHERE kept
)
SELECT run_id, state, page, position,
       CASE coalesce(json_type(ad, '$.title'), 'absent') WHEN 'absent' THEN ''
            WHEN 'VARCHAR' THEN ad ->> '$.title' END AS title,
       CASE coalesce(json_type(ad, '$.company.display_name'), 'absent') WHEN 'absent' THEN ''
            WHEN 'VARCHAR' THEN ad ->> '$.company.display_name' END AS company,
       CASE coalesce(json_type(ad, '$.location.display_name'), 'absent') WHEN 'absent' THEN ''
            WHEN 'VARCHAR' THEN ad ->> '$.location.display_name' END AS location,
       CASE coalesce(json_type(ad, '$.category.label'), 'absent') WHEN 'absent' THEN 'Other'
            WHEN 'VARCHAR' THEN ad ->> '$.category.label' END AS category,
       CASE WHEN json_type(ad, '$.salary_min') IS NULL THEN 0
            WHEN json_type(ad, '$.salary_min') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (ad ->> '$.salary_min')::DOUBLE END AS salary_min,
       CASE WHEN json_type(ad, '$.salary_max') IS NULL THEN 0
            WHEN json_type(ad, '$.salary_max') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (ad ->> '$.salary_max')::DOUBLE END AS salary_max,
       CASE coalesce(json_type(ad, '$.created'), 'absent') WHEN 'absent' THEN ''
            WHEN 'VARCHAR' THEN ad ->> '$.created' END AS created,
       CASE coalesce(json_type(ad, '$.redirect_url'), 'absent') WHEN 'absent' THEN ''
            WHEN 'VARCHAR' THEN ad ->> '$.redirect_url' END AS url
FROM ads
