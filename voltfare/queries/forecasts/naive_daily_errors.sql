-- The folds of the rolling-origin backtest, with the errors of "same hour yesterday".
-- uses: next_hour_targets
WITH days AS (
    SELECT t.target_hour_start::DATE AS test_date,
           (sum(count(*)) OVER (ORDER BY test_date) - count(*))::BIGINT AS train_rows, count(past.grid) AS test_rows,
           sqrt(avg(pow(if(past.volume_kwh < 0, 0, past.volume_kwh) - target_volume_kwh, 2))) AS naive_rmse,
           avg(abs(if(past.volume_kwh < 0, 0, past.volume_kwh) - target_volume_kwh)) AS naive_mae
    FROM next_hour_targets t
    LEFT JOIN zone_hour_features past ON past.grid = t.grid AND past.hour_start = t.target_hour_start - INTERVAL 24 HOUR
    GROUP BY test_date
)
FROM days WHERE train_rows > 0 ORDER BY test_date DESC LIMIT 3
