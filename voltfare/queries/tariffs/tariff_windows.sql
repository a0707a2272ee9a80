-- uses: persistence_tariffs
WITH marked AS (
    SELECT *, (lag(pricing_signal) OVER zone, lag(hour_start) OVER zone + INTERVAL 1 HOUR)
              IS DISTINCT FROM (pricing_signal, hour_start) AS opens
    FROM persistence_tariffs
    WINDOW zone AS (PARTITION BY grid ORDER BY hour_start)
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY grid ORDER BY hour_start) AS window_no FROM marked
)
SELECT grid, min(hour_start) + INTERVAL 1 HOUR AS window_start, max(hour_start) + INTERVAL 2 HOUR AS window_end,
       pricing_signal, count(*) AS window_hours, min(dynamic_tariff_rupee_per_kwh) AS min_tariff,
       avg(dynamic_tariff_rupee_per_kwh) AS avg_tariff, max(dynamic_tariff_rupee_per_kwh) AS max_tariff
FROM numbered
WHERE pricing_signal <> 'BASELINE'
GROUP BY grid, pricing_signal, window_no
