-- Every reading of the four feeds, with its time (null if undated) and its finite value.
WITH delivered AS (
    SELECT 'volume' AS feed, grid, tick, meter_no, volume_kwh AS raw, received_at FROM volume_readings
    UNION ALL SELECT 'duration', grid, tick, meter_no, charging_hours, received_at FROM duration_readings
    UNION ALL SELECT 'occupancy', grid, tick, NULL, busy_piles, received_at FROM occupancy_readings
    UNION ALL SELECT 'price', grid, tick, NULL, price_multiplier, received_at FROM price_readings
), clock AS (
    SELECT tick,
           try(make_timestamp(clock_year, clock_month, clock_day, clock_hour, clock_minute, clock_second))
               AS reading_time
    FROM tick_clock
    WHERE clock_year BETWEEN 1 AND 9999 AND clock_hour BETWEEN 0 AND 23
      AND clock_minute BETWEEN 0 AND 59 AND clock_second BETWEEN 0 AND 59
)
SELECT feed, grid, tick, meter_no, received_at, reading_time,
       date_trunc('hour', reading_time) AS hour_start,
       CASE WHEN isfinite(raw) THEN raw END AS value
FROM delivered LEFT JOIN clock USING (tick)
