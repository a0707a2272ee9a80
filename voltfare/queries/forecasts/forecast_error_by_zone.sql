-- uses: persistence_tariffs
SELECT grid, count(*) AS forecasts, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae, avg(miss) AS bias,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN var_pop(target_volume_kwh) < 1e-12 THEN (avg(miss * miss) < 1e-12)::DOUBLE
            ELSE 1 - avg(miss * miss) / var_pop(target_volume_kwh) END AS r2_score,
       sqrt(avg(pow(predicted_utilization_rate - target_utilization_rate, 2))) AS utilization_rmse
FROM (SELECT *, predicted_volume_kwh - target_volume_kwh AS miss FROM persistence_tariffs)
GROUP BY grid
