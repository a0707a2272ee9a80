-- uses: policy_figures
SELECT CASE elasticity WHEN -0.1 THEN 'low' WHEN -0.28 THEN 'medium' ELSE 'high' END AS scenario, elasticity,
       revenue_gain_pct, stabilization_pct, off_peak_uplift_pct, waiting_reduction_pct, pricing_efficiency
FROM policy_figures
WHERE part IS NULL AND surge_threshold = 0.8 AND discount_threshold = 0.3
