WITH requests AS (
    SELECT run_id, state, unnest(generate_series(1, least(pages_kept + 1, 5)))::INTEGER AS page
    FROM (${listings_per_region})
)
SELECT run_id, state, page, status, coalesce(r.outcome, 'no_response') AS outcome,
       coalesce(r.listings, 0) AS listings
FROM requests LEFT JOIN (${board_responses}) r USING (run_id, state, page)
