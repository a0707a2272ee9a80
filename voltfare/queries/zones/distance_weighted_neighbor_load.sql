-- uses: hourly_measures, listed_routes
WITH energy AS (
    SELECT grid, hour_start, volume_kwh FROM hourly_measures WHERE volume_kwh IS NOT NULL
)
SELECT own.grid, own.hour_start, own.volume_kwh, count(other.grid) AS neighbor_count,
       coalesce(sum(other.volume_kwh / r.distance_km) / sum(1 / r.distance_km), own.volume_kwh) AS neighbor_volume_kwh
FROM energy own
LEFT JOIN (listed_routes r JOIN energy other ON other.grid = r.node_id)
    ON r.to_grid = own.grid AND other.hour_start = own.hour_start
GROUP BY own.grid, own.hour_start, own.volume_kwh
