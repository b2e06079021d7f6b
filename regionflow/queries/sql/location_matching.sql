WITH spellings AS (
    SELECT location, count(*) AS postings,
           (SELECT min(town_id) FROM towns t WHERE t.location = p.location) AS same,
           (SELECT min(town_id) FROM towns t
            WHERE lower(trim(t.location, ' ')) = lower(trim(p.location, ' '))) AS alike
    FROM job_postings p
    WHERE location IS NOT NULL
    GROUP BY location
)
SELECT location, postings,
       CASE WHEN same IS NOT NULL THEN 'exact' WHEN alike IS NOT NULL THEN 'folded'
            WHEN lower(trim(location, ' ')) IN (SELECT lower(trim(state, ' ')) FROM search_states)
                THEN 'state'
            ELSE 'none' END AS match,
       coalesce(same, alike) AS town_id
FROM spellings
