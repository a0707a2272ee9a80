-- uses: timed_readings
WITH per_key AS (
    SELECT grid, count(*) AS deliveries, sum(value) AS delivered,
           first(value ORDER BY received_at DESC, value DESC NULLS LAST) AS latest,
           count(DISTINCT value) + bool_or(value IS NULL)::INTEGER AS versions
    FROM timed_readings
    WHERE feed = 'volume'
    GROUP BY grid, tick, meter_no
)
SELECT grid, sum(deliveries)::BIGINT AS delivered_rows, count(*) AS current_rows,
       count(*) FILTER (versions > 1) AS corrected_keys,
       coalesce(sum(delivered), 0) AS delivered_kwh, coalesce(sum(latest), 0) AS current_kwh
FROM per_key
GROUP BY grid
