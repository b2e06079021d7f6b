WITH moves AS (
    SELECT *, max(received_on) OVER (PARTITION BY origin_town_id, dest_town_id) AS latest
    FROM (${work_records})
    WHERE origin_town_id IS NOT NULL AND dest_town_id IS NOT NULL
)
SELECT origin_town_id, dest_town_id, coalesce(sum(persons), 0)::BIGINT AS migrants,
       count(*) AS records, min(received_on) AS first_received, max(received_on) AS last_received,
       coalesce(sum(persons) FILTER (received_on = latest), 0)::BIGINT AS last_change
FROM moves
GROUP BY 1, 2
