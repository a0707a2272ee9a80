-- uses: naive_holdout_errors, named_figures
SELECT 'Prediction Metrics' AS metric_group, unnest(['RMSE', 'MAE', 'R2 Score', 'Utilization RMSE']) AS metric,
       unnest([rmse, mae, r2_score, utilization_rmse]) AS value
FROM naive_holdout_errors
WHERE model = 'persistence'
UNION ALL
SELECT metric_group, metric, value FROM named_figures WHERE part = 'test'
