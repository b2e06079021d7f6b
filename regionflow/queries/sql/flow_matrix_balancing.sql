WITH RECURSIVE links AS (${town_links}), appeal AS (
    SELECT dest_town_id, coalesce(job_openings, 0) + 1 AS pull
    FROM (SELECT DISTINCT dest_town_id FROM links)
    LEFT JOIN (${town_openings}) ON town_id = dest_town_id
), fitted AS (
    SELECT origin_town_id, dest_town_id, migrants,
           pull / (SELECT sum(pull) FROM appeal) * sum(migrants) OVER () AS target,
           sum(migrants) OVER (PARTITION BY origin_town_id) AS outflow,
           0 AS step, migrants::DOUBLE AS value
    FROM links JOIN appeal USING (dest_town_id)
    UNION ALL
    SELECT origin_town_id, dest_town_id, migrants, target, outflow, step + 1,
           value * if(step % 2 = 0, target / sum(value) OVER (PARTITION BY dest_town_id),
                      outflow / sum(value) OVER (PARTITION BY origin_town_id))
    FROM fitted
    WHERE step < 20
)
SELECT origin_town_id, dest_town_id, migrants, value AS balanced_migrants
FROM fitted
WHERE step = 20
