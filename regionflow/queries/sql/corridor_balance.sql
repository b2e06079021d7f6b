WITH corridors AS (
    SELECT least(origin_town_id, dest_town_id) AS town_a,
           greatest(origin_town_id, dest_town_id) AS town_b,
           coalesce(sum(persons) FILTER (origin_town_id < dest_town_id), 0)::BIGINT AS a_to_b,
           coalesce(sum(persons) FILTER (origin_town_id > dest_town_id), 0)::BIGINT AS b_to_a
    FROM (${work_records})
    WHERE origin_town_id <> dest_town_id
    GROUP BY 1, 2
)
SELECT *, a_to_b - b_to_a AS net,
       if(a_to_b + b_to_a > 0, abs(a_to_b - b_to_a) / (a_to_b + b_to_a), NULL) AS one_sidedness
FROM corridors
