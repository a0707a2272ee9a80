-- uses: imputed_measures
WITH sized AS (
    SELECT *, coalesce(nullif(pile_count, 0), median(pile_count::DOUBLE) OVER ()) AS charger_count
    FROM imputed_measures LEFT JOIN zones USING (grid)
), capped AS (
    SELECT *, if(charger_count < 1, 1, charger_count) AS cap, busy_piles - charger_count AS overflow FROM sized
)
SELECT grid, hour_start, volume_kwh, charger_count, fast_count / cap AS fast_share, slow_count / cap AS slow_share,
       CASE WHEN charging_duration_hours / cap < 0 THEN 0
            WHEN charging_duration_hours / cap > 1.5 THEN 1.5
            ELSE charging_duration_hours / cap END AS utilization_rate,
       if(busy_piles / cap < 0, 0, busy_piles / cap) AS occupancy_density,
       if(overflow < 0, 0, overflow)
           + if(occupancy_density < 0.85, 0, occupancy_density - 0.85) * charger_count * 0.25 AS queue_length_proxy,
       15 * volume_kwh AS baseline_revenue_rupee,
       15 * volume_kwh * historical_price_multiplier AS historical_revenue_rupee
FROM capped
