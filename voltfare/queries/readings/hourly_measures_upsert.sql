-- uses: hourly_measures
FROM hourly_measures
JOIN (
    SELECT grid, hour_start, min(received_at::DATE) AS first_load, max(received_at::DATE) AS last_load,
           count(DISTINCT received_at::DATE) AS load_count
    FROM timed_readings
    GROUP BY grid, hour_start
) USING (grid, hour_start)
