-- uses: wide_readings_unpivot
SELECT folder_id, grid, date_trunc('hour', reading_time) AS hour_start,
       sum(coalesce(reading, 0)) FILTER (measure = 'volume') AS volume_kwh,
       sum(coalesce(reading, 0)) FILTER (measure = 'duration') AS charging_duration_hours,
       avg(reading) FILTER (measure = 'occupancy') AS busy_piles,
       avg(reading) FILTER (measure = 'price') AS historical_price_multiplier
FROM wide_readings_unpivot
WHERE reading_time IS NOT NULL
GROUP BY ALL
