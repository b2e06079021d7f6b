SELECT state, category, sum(count)::BIGINT AS openings,
       sum(count) / sum(sum(count)) OVER (PARTITION BY category) AS share
FROM (${openings_by_state_category})
GROUP BY GROUPING SETS ((state, category), (state))
