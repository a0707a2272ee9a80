-- The default variant's headline figures under their published names.
-- uses: policy_figures
SELECT part,
       unnest(repeat(['Pricing Optimization Metrics'], 3) || repeat(['System Quality Metrics'], 2)) AS metric_group,
       unnest(['Revenue Gain %', 'Net Utilization Stabilization %', 'Off-Peak Uplift %',
               'Average Waiting Time Reduction %', 'Pricing Efficiency Score']) AS metric,
       unnest([revenue_gain_pct, stabilization_pct, off_peak_uplift_pct, waiting_reduction_pct, pricing_efficiency])
           AS value
FROM policy_figures
WHERE is_default
