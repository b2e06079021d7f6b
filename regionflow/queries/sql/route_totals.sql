-- Work migrants per ordered pair of states.
SELECT state_of_last_residence AS origin, state_of_enumeration AS destination,
       coalesce(sum(persons), 0)::BIGINT AS migrants
FROM (${work_records})
WHERE state_of_last_residence IS NOT NULL AND state_of_enumeration IS NOT NULL
GROUP BY 1, 2
