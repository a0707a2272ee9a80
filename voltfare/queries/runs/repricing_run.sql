-- uses: baseline_run_end_to_end, policy_figures
SELECT metric_group, metric, value AS value_before,
       CASE metric WHEN 'Revenue Gain %' THEN revenue_gain_pct
                   WHEN 'Net Utilization Stabilization %' THEN stabilization_pct
                   WHEN 'Off-Peak Uplift %' THEN off_peak_uplift_pct
                   WHEN 'Average Waiting Time Reduction %' THEN waiting_reduction_pct
                   WHEN 'Pricing Efficiency Score' THEN pricing_efficiency
                   ELSE value END AS value_after,
       value_after - value_before AS change
FROM baseline_run_end_to_end, policy_figures
WHERE part = 'test' AND (surge_threshold, discount_threshold, elasticity) = (0.7, 0.3, -0.28)
