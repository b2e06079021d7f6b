WITH entries AS (
    SELECT report_id, unnest(json_extract(doc, '$.job_openings_by_state[*]')) AS entry
    FROM (${readable_reports})
)
SELECT report_id, if(json_type(entry, '$.state') = 'VARCHAR', entry ->> '$.state', '') AS state,
       coalesce(sum(try_cast(regexp_extract(entry -> '$.count', '^(-?\d+)(\.0+)?$', 1) AS BIGINT)),
                0)::BIGINT AS total_openings
FROM entries
GROUP BY 1, 2
