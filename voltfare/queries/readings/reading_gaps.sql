-- uses: timed_readings
WITH spans AS (
    SELECT grid, min(hour_start) AS span_start, max(hour_start) AS span_end FROM timed_readings GROUP BY grid
), hours AS (
    SELECT *, unnest(generate_series(span_start, span_end, INTERVAL 1 HOUR)) AS hour_start FROM spans
), expected AS (
    SELECT *, unnest(['volume', 'duration', 'occupancy', 'price']) AS feed FROM hours
), missing AS (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY feed, grid ORDER BY hour_start)) AS stretch
    FROM expected ANTI JOIN (FROM timed_readings WHERE value IS NOT NULL) USING (feed, grid, hour_start)
)
SELECT feed, grid, min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS missing_hours,
       first_hour = min(span_start) AND last_hour = max(span_end) AS whole_span
FROM missing
GROUP BY feed, grid, stretch
