-- The road distances above 0 between two different listed zones.
FROM zone_distances
WHERE isfinite(distance_km) AND distance_km > 0 AND node_id <> to_grid
  AND node_id IN (SELECT grid FROM zones) AND to_grid IN (SELECT grid FROM zones)
