-- The towns at either end of a link, with the weight of their incoming links.
SELECT town_id, sum(if(town_id = dest_town_id, migrants, 0))::BIGINT AS inflow
FROM (SELECT *, unnest([origin_town_id, dest_town_id]) AS town_id FROM (${town_links}))
GROUP BY town_id
