-- uses: policy_projections
SELECT grid, hour_start, target_volume_kwh, target_utilization_rate,
       v AS predicted_volume_kwh, u AS predicted_utilization_rate, congestion_probability, tariff_multiplier,
       tariff AS dynamic_tariff_rupee_per_kwh, pricing_signal,
       v * tariff AS expected_dynamic_revenue_rupee, 15 * v AS expected_flat_revenue_rupee
FROM policy_projections
WHERE is_default
