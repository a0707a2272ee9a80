-- The bars that the naive forecasts set on the zone-order holdout.
-- uses: naive_holdout_errors
SELECT CASE model WHEN 'persistence' THEN 'utilization_rmse' ELSE 'mae' END AS error, model AS yardstick,
       CASE model WHEN 'persistence' THEN utilization_rmse ELSE mae / 2 END AS bar
FROM naive_holdout_errors
