-- uses: timed_readings
SELECT feed,
       count(grid) AS total_rows,
       count(grid) - count(value) AS null_values,
       count(*) FILTER (value < 0) AS negative_values,
       count(grid) - count(hour_start) AS undated_rows,
       count(grid) FILTER (grid NOT IN (SELECT grid FROM zones)) AS unlisted_rows,
       count(grid) - count(DISTINCT (grid, tick, meter_no)) FILTER (grid IS NOT NULL) AS repeated_keys,
       count(*) FILTER (received_at > hour_start + INTERVAL 65 MINUTE) AS late_rows
FROM (VALUES ('volume'), ('duration'), ('occupancy'), ('price')) AS feeds (feed)
LEFT JOIN timed_readings USING (feed)
GROUP BY feed
