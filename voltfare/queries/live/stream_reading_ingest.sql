-- uses: timed_readings
SELECT coalesce(reading_time, received_at)::DATE AS reading_date,
       CASE WHEN reading_time IS NULL THEN 'undated' WHEN value IS NULL THEN 'no_value'
            WHEN grid NOT IN (SELECT grid FROM zones) THEN 'unlisted' ELSE 'ok' END AS status,
       count(*) AS readings, count(DISTINCT grid) AS zone_count, coalesce(sum(value), 0) AS volume_kwh
FROM timed_readings
WHERE feed = 'volume'
GROUP BY 1, 2
