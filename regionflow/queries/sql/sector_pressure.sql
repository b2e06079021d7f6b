SELECT state, category, count AS openings,
       (count / sum(count) OVER (PARTITION BY state))
           / (sum(count) OVER (PARTITION BY category) / sum(count) OVER ()) AS specialisation,
       coalesce(a.migrants, 0) AS migrants,
       coalesce(a.migrants, 0) / (count + 1) AS migrants_per_opening
FROM (${openings_by_state_category}) LEFT JOIN (${work_arrivals}) a USING (state)
