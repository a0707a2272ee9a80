-- uses: zone_hour_features
SELECT own.grid, own.hour_start, own.volume_kwh, own.utilization_rate, later.hour_start AS target_hour_start,
       later.volume_kwh AS target_volume_kwh, later.utilization_rate AS target_utilization_rate
FROM zone_hour_features own
ASOF JOIN zone_hour_features later ON own.grid = later.grid AND own.hour_start < later.hour_start
WHERE later.volume_kwh IS NOT NULL AND later.utilization_rate IS NOT NULL
