-- The adjacency cells with a finite weight whose two ends are listed zones.
FROM zone_adjacency
WHERE isfinite(weight) AND node_id IN (SELECT grid FROM zones) AND to_grid IN (SELECT grid FROM zones)
