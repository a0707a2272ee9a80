-- uses: timed_readings
SELECT grid, hour_start,
       sum(coalesce(value, 0)) FILTER (feed = 'volume') AS volume_kwh,
       sum(coalesce(value, 0)) FILTER (feed = 'duration') AS charging_duration_hours,
       avg(value) FILTER (feed = 'occupancy') AS busy_piles,
       avg(value) FILTER (feed = 'price') AS historical_price_multiplier
FROM timed_readings
WHERE hour_start IS NOT NULL
GROUP BY grid, hour_start
