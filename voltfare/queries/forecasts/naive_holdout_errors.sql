-- The errors of the two naive forecasts on the zone-order holdout.
-- uses: next_hour_targets, holdout_split
WITH marked AS (
    SELECT *, count(*) FILTER (zone_order_split = 'train') OVER () AS train_rows,
           avg(target_volume_kwh) FILTER (zone_order_split = 'train') OVER () AS mean_kwh,
           avg(target_utilization_rate) FILTER (zone_order_split = 'train') OVER () AS mean_rate
    FROM next_hour_targets JOIN holdout_split USING (grid, hour_start)
), errors AS (
    SELECT train_rows, target_volume_kwh, unnest(['persistence', 'training_mean']) AS model,
           greatest(unnest([volume_kwh, mean_kwh]), 0) - target_volume_kwh AS miss,
           unnest([utilization_rate, mean_rate]) - target_utilization_rate AS rate_miss
    FROM marked
    WHERE zone_order_split = 'test'
)
SELECT model, train_rows, count(*) AS test_rows, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN var_pop(target_volume_kwh) < 1e-12 THEN (avg(miss * miss) < 1e-12)::DOUBLE
            ELSE 1 - avg(miss * miss) / var_pop(target_volume_kwh) END AS r2_score,
       sqrt(avg(rate_miss * rate_miss)) AS utilization_rmse
FROM errors
GROUP BY model, train_rows
