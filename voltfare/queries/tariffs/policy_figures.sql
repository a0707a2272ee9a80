-- The headline figures of each variant, over all rows (part is null) and over each part of the zone-order split.
-- It presupposes at least one labelled row.
-- uses: policy_projections, holdout_split
SELECT surge_threshold, discount_threshold, elasticity, is_default, zone_order_split AS part,
       count(*) FILTER (pricing_signal = 'SURGE') AS surge_hours,
       count(*) FILTER (pricing_signal = 'DISCOUNT') AS discount_hours,
       100 * (sum(dynamic_revenue_rupee) / nullif(sum(flat_revenue_rupee), 0) - 1) AS revenue_gain_pct,
       coalesce(100 * avg(u - simulated_utilization_rate) FILTER (u >= surge_threshold)
                / greatest(avg(u) FILTER (u >= surge_threshold), 1e-9), 0) AS stabilization_pct,
       100 * (coalesce(sum(simulated_volume_kwh) FILTER (u <= discount_threshold), 0)
              / greatest(sum(v) FILTER (u <= discount_threshold), 1e-9) - 1) AS off_peak_uplift_pct,
       100 * avg(baseline_waiting_proxy - dynamic_waiting_proxy) / greatest(avg(baseline_waiting_proxy), 1e-9)
           AS waiting_reduction_pct,
       sum(dynamic_revenue_rupee) / greatest(sum(simulated_volume_kwh), 1e-9) AS pricing_efficiency
FROM policy_projections JOIN holdout_split USING (grid, hour_start)
GROUP BY surge_threshold, discount_threshold, elasticity, is_default, ROLLUP (zone_order_split)
