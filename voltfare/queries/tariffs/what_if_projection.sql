-- uses: policy_projections
SELECT grid, hour_start, v AS predicted_volume_kwh, u AS predicted_utilization_rate,
       tariff AS dynamic_tariff_rupee_per_kwh, pricing_signal, simulated_volume_kwh, simulated_utilization_rate,
       flat_revenue_rupee, dynamic_revenue_rupee, baseline_waiting_proxy, dynamic_waiting_proxy
FROM policy_projections
WHERE is_default
