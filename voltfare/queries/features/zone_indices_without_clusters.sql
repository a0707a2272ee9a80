-- uses: next_hour_targets, zone_station_supply
SELECT grid, avg(utilization_rate) AS avg_utilization_rate,
       quantile_cont(utilization_rate, 0.95) AS p95_utilization_rate,
       avg(occupancy_density) AS avg_occupancy_density, avg(queue_length_proxy) AS avg_queue_length_proxy,
       sum(volume_kwh) AS total_volume_kwh, sum(baseline_revenue_rupee) AS baseline_revenue_rupee,
       charger_count, nearby_station_count
FROM zone_hour_features
SEMI JOIN next_hour_targets USING (grid, hour_start)
LEFT JOIN zone_station_supply USING (grid)
GROUP BY ALL
