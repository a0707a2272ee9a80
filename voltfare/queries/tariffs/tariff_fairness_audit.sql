-- uses: persistence_tariffs
WITH classed AS (
    SELECT *, CASE cbd WHEN 1 THEN 'cbd' WHEN 0 THEN 'other' ELSE 'unknown' END AS district,
           CASE WHEN fast_count > 0 THEN 'fast' WHEN fast_count = 0 THEN 'slow_only' ELSE 'unknown' END AS charger,
           if(hour(hour_start + INTERVAL 1 HOUR) IN (8, 9, 10, 17, 18, 19, 20, 21), 'peak', 'off_peak') AS period
    FROM persistence_tariffs LEFT JOIN zones USING (grid)
)
SELECT coalesce(district, 'all') AS district_type, coalesce(charger, 'all') AS charger_class,
       coalesce(period, 'all') AS day_period, count(DISTINCT grid) AS zone_count, count(*) AS zone_hours,
       100 * avg((pricing_signal = 'SURGE')::INTEGER) AS surge_pct,
       100 * avg((pricing_signal = 'DISCOUNT')::INTEGER) AS discount_pct,
       avg(dynamic_tariff_rupee_per_kwh) AS avg_tariff,
       100 * (sum(expected_dynamic_revenue_rupee) / nullif(sum(expected_flat_revenue_rupee), 0) - 1) AS bill_change_pct
FROM classed
GROUP BY CUBE (district, charger, period)
HAVING count(*) > 0
