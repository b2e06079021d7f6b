WITH RECURSIVE linked AS (${linked_towns}), mains AS (
    SELECT origin_town_id, first(dest_town_id ORDER BY migrants DESC, dest_town_id) AS main
    FROM (${town_links})
    GROUP BY origin_town_id
), parents AS (
    SELECT t.town_id, if(m.inflow > t.inflow, main, NULL) AS parent_id
    FROM linked t
    LEFT JOIN mains ON origin_town_id = t.town_id
    LEFT JOIN linked m ON m.town_id = main
), basins AS (
    SELECT *, town_id AS centre_id, 0 AS depth FROM parents WHERE parent_id IS NULL
    UNION ALL
    SELECT p.*, centre_id, depth + 1 FROM parents p JOIN basins b ON b.town_id = p.parent_id
)
SELECT *, count(*) OVER (PARTITION BY centre_id) AS basin_towns FROM basins
