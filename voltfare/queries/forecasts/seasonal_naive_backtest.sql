-- uses: timed_readings
WITH actual AS (
    SELECT grid, hour_start, sum(value) AS kwh
    FROM timed_readings
    WHERE feed = 'volume' AND value IS NOT NULL AND hour_start IS NOT NULL
    GROUP BY ALL
), errors AS (
    SELECT lag_hours, a.hour_start::DATE AS target_date, greatest(past.kwh, 0) - a.kwh AS miss
    FROM (SELECT *, unnest([1, 24, 168]) AS lag_hours FROM actual) a
    JOIN actual past ON past.grid = a.grid AND past.hour_start = a.hour_start - to_hours(lag_hours)
)
SELECT lag_hours, target_date, count(*) AS forecasts, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
       avg(miss) AS bias
FROM errors
GROUP BY ALL
