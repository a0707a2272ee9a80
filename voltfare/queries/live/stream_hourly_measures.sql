-- uses: hourly_measures
FROM hourly_measures
JOIN (SELECT grid, hour_start, count(*) AS readings FROM timed_readings GROUP BY ALL) USING (grid, hour_start)
