-- uses: persistence_tariffs, listed_routes
WITH discounts AS (
    FROM persistence_tariffs WHERE pricing_signal = 'DISCOUNT'
)
SELECT s.grid, s.hour_start, d.grid AS redirect_grid, r.distance_km,
       s.dynamic_tariff_rupee_per_kwh - d.dynamic_tariff_rupee_per_kwh AS saving_rupee_per_kwh,
       (SELECT min(own.hour_start) FROM discounts own WHERE own.grid = s.grid AND own.hour_start > s.hour_start)
           AS next_discount_hour
FROM persistence_tariffs s
LEFT JOIN (listed_routes r JOIN discounts d ON d.grid = r.to_grid) ON r.node_id = s.grid AND d.hour_start = s.hour_start
WHERE s.pricing_signal = 'SURGE'
QUALIFY row_number() OVER (PARTITION BY s.grid, s.hour_start ORDER BY r.distance_km, d.grid) = 1
