-- uses: zone_hour_features, persistence_tariffs
SELECT f.hour_start::DATE AS revenue_date, count(*) AS zone_hours, sum(f.volume_kwh) AS volume_kwh,
       sum(f.baseline_revenue_rupee) AS baseline_revenue_rupee,
       sum(f.historical_revenue_rupee) AS historical_revenue_rupee,
       sum(f.volume_kwh * coalesce(t.dynamic_tariff_rupee_per_kwh, 15)) AS recommended_revenue_rupee
FROM zone_hour_features f
LEFT JOIN persistence_tariffs t ON t.grid = f.grid AND t.hour_start = f.hour_start - INTERVAL 1 HOUR
GROUP BY revenue_date
