SELECT origin, destination, migrants, if(migrants >= 1000000, 'high', 'medium') AS volume_category,
       o.map_x AS origin_x, o.map_y AS origin_y, d.map_x AS dest_x, d.map_y AS dest_y,
       origin <> destination AND o.map_x IS NOT NULL AND o.map_y IS NOT NULL
           AND d.map_x IS NOT NULL AND d.map_y IS NOT NULL AS drawable
FROM (${route_totals})
LEFT JOIN search_states o ON o.state = origin
LEFT JOIN search_states d ON d.state = destination
WHERE migrants >= 300000
