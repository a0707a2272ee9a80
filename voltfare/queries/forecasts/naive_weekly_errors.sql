-- The weeks that get a model version, with the error of the no-change forecast in each.
-- uses: next_hour_targets
SELECT date_trunc('week', target_hour_start)::DATE AS week_start,
       (row_number() OVER (ORDER BY week_start) - 1)::INTEGER AS model_version,
       (sum(count(*)) OVER (ORDER BY week_start) - count(*))::BIGINT AS train_rows, count(*) AS scored_rows,
       sqrt(avg(pow(utilization_rate - target_utilization_rate, 2))) AS persistence_utilization_rmse
FROM next_hour_targets
GROUP BY week_start
QUALIFY model_version > 0
