SELECT (fetched_at + INTERVAL 330 MINUTE)::DATE AS day, state, count(*) AS requests,
       count(*) FILTER (status IS NULL) AS no_response,
       count(*) FILTER (status = 429) AS rate_limited,
       count(*) FILTER (status >= 400 AND status <> 429) AS http_errors,
       count(*) FILTER (outcome = 'bad_body') AS bad_bodies,
       (no_response + rate_limited + http_errors + bad_bodies) / requests AS failure_rate,
       sum(if(kept, 0, listings))::BIGINT AS lost_listings
FROM (${board_responses})
GROUP BY 1, 2
