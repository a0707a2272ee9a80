-- uses: time_filled_cells
SELECT grid, hour_start,
       max(value) FILTER (measure = 'volume_kwh') AS volume_kwh,
       max(value) FILTER (measure = 'charging_duration_hours') AS charging_duration_hours,
       max(value) FILTER (measure = 'busy_piles') AS busy_piles,
       max(value) FILTER (measure = 'historical_price_multiplier') AS historical_price_multiplier,
       (count(*) FILTER (source <> 'observed'))::INTEGER AS filled_cells
FROM time_filled_cells
GROUP BY grid, hour_start
