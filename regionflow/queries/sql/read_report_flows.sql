WITH elements AS (
    SELECT *, generate_subscripts(json_extract(doc, '$.migration_flows[*]'), 1) - 1 AS position,
           unnest(json_extract(doc, '$.migration_flows[*]')) AS flow
    FROM (${readable_reports})
)
SELECT report_id, position::INTEGER AS position, site_id,
       if(json_type(doc, '$.generated_at') = 'VARCHAR', doc ->> '$.generated_at', NULL)
           AS generated_at,
       if(json_type(flow, '$.origin') = 'VARCHAR', flow ->> '$.origin', NULL)
           AS origin,
       if(json_type(flow, '$.destination') = 'VARCHAR', flow ->> '$.destination', NULL)
           AS destination,
       try_cast(regexp_extract(flow -> '$.migrants', '^(-?\d+)(\.0+)?$', 1) AS BIGINT)
           AS migrants,
       try_cast(regexp_extract(flow -> '$.dest_job_openings', '^(-?\d+)(\.0+)?$', 1) AS BIGINT)
           AS dest_job_openings,
       try_cast(regexp_extract(flow -> '$.origin_job_openings', '^(-?\d+)(\.0+)?$', 1) AS BIGINT)
           AS origin_job_openings,
       try_cast((flow -> '$.migration_pressure')::VARCHAR AS DOUBLE) AS migration_pressure,
       if(json_type(flow, '$.volume_category') = 'VARCHAR', flow ->> '$.volume_category', NULL)
           AS volume_category
FROM elements
