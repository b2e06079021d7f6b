SELECT run_id, state, count(page)::INTEGER AS pages_kept,
       coalesce(sum(r.listings), 0)::BIGINT AS listings, count(page) = 5 AS at_cap,
       (sum(coalesce(sum(r.listings), 0)) OVER (PARTITION BY run_id))::BIGINT AS run_listings
FROM (${planned_searches})
LEFT JOIN (SELECT * FROM (${board_responses}) WHERE kept) r USING (run_id, state)
GROUP BY run_id, state
