SELECT zone_id, neighbor_id FROM zone_borders
UNION
SELECT neighbor_id, zone_id FROM zone_borders
