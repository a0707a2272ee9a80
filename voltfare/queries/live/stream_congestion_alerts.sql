-- uses: stream_tariff_signals
SELECT grid, min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS congested_hours,
       max(utilization_rate) AS peak_utilization
FROM (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY grid ORDER BY hour_start)) AS stretch
    FROM stream_tariff_signals
    WHERE utilization_rate > 0.8
)
GROUP BY grid, stretch
HAVING count(*) >= 3
