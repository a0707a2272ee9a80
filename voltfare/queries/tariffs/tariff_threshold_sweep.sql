-- uses: policy_figures
SELECT printf('s%.0f_d%.0f', 100 * surge_threshold, 100 * discount_threshold) AS policy,
       surge_threshold, discount_threshold, surge_hours, discount_hours,
       revenue_gain_pct, stabilization_pct, off_peak_uplift_pct, waiting_reduction_pct, pricing_efficiency
FROM policy_figures
WHERE part IS NULL AND elasticity = -0.28
