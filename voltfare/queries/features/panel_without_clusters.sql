-- uses: next_hour_targets, calendar_profile_features, neighbor_features, zone_station_supply
SELECT f.*, m.charging_duration_hours, m.busy_piles, m.historical_price_multiplier,
       c.* EXCLUDE (grid, hour_start), n.* EXCLUDE (grid, hour_start), s.* EXCLUDE (grid),
       z.num, z.fast_count, z.slow_count, z.cbd, z.dynamic_pricing,
       if(isfinite(z.area), z.area, NULL) AS area, if(isfinite(z.lon), z.lon, NULL) AS lon,
       if(isfinite(z.la), z.la, NULL) AS la, t.target_volume_kwh, t.target_utilization_rate
FROM zone_hour_features f
JOIN next_hour_targets t USING (grid, hour_start)
JOIN imputed_measures m USING (grid, hour_start)
JOIN calendar_profile_features c USING (grid, hour_start)
JOIN neighbor_features n USING (grid, hour_start)
LEFT JOIN zones z USING (grid)
LEFT JOIN zone_station_supply s USING (grid)
