-- uses: persistence_tariffs
WITH hindsight AS (
    SELECT *, target_utilization_rate AS u,
           CASE WHEN u > 0.8 THEN 'SURGE' WHEN u < 0.3 THEN 'DISCOUNT' ELSE 'BASELINE' END AS realized_signal,
           15 * least(1.45, CASE WHEN u > 0.8 THEN 1 + 0.75 * (u - 0.8) + 0.28 / (1 + exp(-12 * (u - 0.8)))
                                 WHEN u < 0.3 THEN 1 - 0.12 * (0.3 - u) / 0.3 ELSE 1 END) AS realized_tariff
    FROM persistence_tariffs
), pairs AS (
    SELECT pricing_signal, unnest(['DISCOUNT', 'BASELINE', 'SURGE']) AS realized_signal
    FROM (SELECT unnest(['DISCOUNT', 'BASELINE', 'SURGE']) AS pricing_signal)
)
SELECT pricing_signal, realized_signal, count(grid) AS zone_hours, coalesce(sum(target_volume_kwh), 0) AS volume_kwh,
       coalesce(sum(target_volume_kwh * (dynamic_tariff_rupee_per_kwh - realized_tariff)), 0) AS overcharge_rupee
FROM pairs LEFT JOIN hindsight USING (pricing_signal, realized_signal)
GROUP BY ALL
