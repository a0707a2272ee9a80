-- uses: timed_readings, listed_edges
WITH observed AS (
    SELECT grid, hour_start, if(feed IN ('volume', 'duration'), sum(value), avg(value)) AS actual,
           CASE feed WHEN 'volume' THEN 'volume_kwh' WHEN 'duration' THEN 'charging_duration_hours'
                     WHEN 'occupancy' THEN 'busy_piles' ELSE 'historical_price_multiplier' END AS measure
    FROM timed_readings
    WHERE hour_start IS NOT NULL AND value IS NOT NULL
    GROUP BY grid, hour_start, feed
), errors AS (
    SELECT measure, 'forward' AS method,
           lag(actual) OVER (PARTITION BY grid, measure ORDER BY hour_start) - actual AS miss
    FROM observed
    UNION ALL
    SELECT own.measure, 'neighbor', avg(other.actual) - own.actual
    FROM observed own
    JOIN listed_edges e ON e.node_id = own.grid AND e.to_grid <> own.grid AND e.weight > 0
    JOIN observed other ON other.grid = e.to_grid AND other.hour_start = own.hour_start AND other.measure = own.measure
    GROUP BY own.grid, own.hour_start, own.measure, own.actual
    UNION ALL
    SELECT measure, 'median', median(actual) OVER (PARTITION BY measure) - actual FROM observed
)
SELECT measure, method, count(*) AS cells, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae, avg(miss) AS bias
FROM errors
WHERE miss IS NOT NULL
GROUP BY measure, method
