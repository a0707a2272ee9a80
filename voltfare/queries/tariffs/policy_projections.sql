-- Every labelled row, priced from the no-change forecast and projected, under each variant of the parameters.
-- uses: next_hour_targets
WITH varied AS (
    SELECT *, greatest(volume_kwh, 0) AS v, utilization_rate AS u,
           unnest([0.7, 0.7, 0.7, 0.8, 0.8, 0.8, 0.9, 0.9, 0.9, 0.8, 0.8]::DOUBLE[]) AS surge_threshold,
           unnest([0.2, 0.3, 0.4, 0.2, 0.3, 0.4, 0.2, 0.3, 0.4, 0.3, 0.3]::DOUBLE[]) AS discount_threshold,
           unnest((repeat([-0.28], 9) || [-0.1, -0.7])::DOUBLE[]) AS elasticity
    FROM next_hour_targets
), priced AS (
    SELECT *, 1 / (1 + exp(-12 * (u - surge_threshold))) AS congestion_probability,
           CASE WHEN u > surge_threshold THEN 'SURGE' WHEN u < discount_threshold THEN 'DISCOUNT' ELSE 'BASELINE' END
               AS pricing_signal,
           least(1.45, greatest(0.85, CASE pricing_signal
               WHEN 'SURGE' THEN 1 + 0.75 * (u - surge_threshold) + 0.28 * congestion_probability
               WHEN 'DISCOUNT' THEN 1 - 0.12 * (discount_threshold - u) / discount_threshold
               ELSE 1 END)) AS tariff_multiplier,
           15 * tariff_multiplier AS tariff
    FROM varied
)
SELECT *, (surge_threshold, discount_threshold, elasticity) = (0.8, 0.3, -0.28) AS is_default,
       least(1.22, greatest(0.72, 1 + elasticity * (tariff - 15) / 15)) + if(pricing_signal = 'DISCOUNT', 0.18, 0)
           AS factor,
       v * factor AS simulated_volume_kwh,
       least(1.5, greatest(0, u * (0.72 + 0.28 * factor))) AS simulated_utilization_rate,
       15 * v AS flat_revenue_rupee, simulated_volume_kwh * tariff AS dynamic_revenue_rupee,
       60 * greatest(u - 0.85, 0) AS baseline_waiting_proxy,
       60 * greatest(simulated_utilization_rate - 0.85, 0) AS dynamic_waiting_proxy
FROM priced
