-- uses: what_if_projection
SELECT *, rank() OVER (ORDER BY surge_hours DESC) AS surge_rank
FROM (
    SELECT grid, count(*) AS zone_hours,
           count(*) FILTER (pricing_signal = 'SURGE') AS surge_hours,
           count(*) FILTER (pricing_signal = 'DISCOUNT') AS discount_hours,
           sum(w.flat_revenue_rupee) AS flat_revenue_rupee, sum(w.dynamic_revenue_rupee) AS dynamic_revenue_rupee,
           100 * (sum(w.dynamic_revenue_rupee) / nullif(sum(w.flat_revenue_rupee), 0) - 1) AS revenue_gain_pct,
           sum(w.dynamic_revenue_rupee) / nullif(sum(simulated_volume_kwh), 0) AS paid_rupee_per_kwh,
           avg(baseline_waiting_proxy - dynamic_waiting_proxy) AS waiting_saved
    FROM what_if_projection w
    GROUP BY grid
)
