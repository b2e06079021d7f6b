WITH searches AS (
    SELECT state, count(*) FILTER (kept) = 5 AS at_cap, sum(if(kept, listings, 0)) AS found,
           bool_or(page = 1 AND outcome IN ('ok', 'empty')) AS answered,
           max(try_cast(regexp_extract(doc -> '$.count', '^(-?\d+)(\.0+)?$', 1) AS BIGINT))
               FILTER (page = 1 AND outcome IN ('ok', 'empty')) AS announced
    FROM (${board_responses})
    GROUP BY run_id, state
)
SELECT state, count(*) AS searches, count(*) FILTER (NOT answered) AS failed_searches,
       count(*) FILTER (answered AND announced IS NULL) AS unannounced_searches,
       sum(found)::BIGINT AS listings,
       sum(if(at_cap AND announced > found, announced - found, 0))::BIGINT AS missed_at_cap,
       sum(if(NOT at_cap AND announced > found, announced - found, 0))::BIGINT AS missed_after_stop,
       sum(found) FILTER (announced IS NOT NULL)
           / nullif(sum(greatest(announced, found)) FILTER (announced IS NOT NULL), 0) AS coverage
FROM searches
GROUP BY state
