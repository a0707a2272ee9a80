-- uses: persistence_tariffs, holdout_split
WITH errors AS (
    SELECT *, predicted_utilization_rate AS u, floor((u - target_utilization_rate) * 524288 + 0.5) / 524288 AS excess
    FROM persistence_tariffs JOIN holdout_split USING (grid, hour_start)
), margins AS (
    SELECT pricing_signal, ((count(excess) + 1) * 95 + 99) // 100 AS place,
           list_sort(list(excess))[place] AS below, list_sort(list(-excess))[place] AS above
    FROM errors
    WHERE time_order_split = 'train'
    GROUP BY pricing_signal
), ranges AS (
    SELECT *, [least(1.5, greatest(0, u - coalesce(below, 1.5))), least(1.5, greatest(0, u + coalesce(above, 1.5)))]
               AS ends,
           [CASE WHEN x > 0.8 THEN 'SURGE' WHEN x < 0.3 THEN 'DISCOUNT' ELSE 'BASELINE' END FOR x IN ends] AS signals,
           [15 * CASE WHEN x > 0.8 THEN least(1.45, 1 + 0.75 * (x - 0.8) + 0.28 / (1 + exp(-12 * (x - 0.8))))
                      WHEN x < 0.3 THEN 1 - 0.12 * (0.3 - x) / 0.3 ELSE 1 END FOR x IN ends] AS prices
    FROM errors LEFT JOIN margins USING (pricing_signal)
    WHERE time_order_split = 'test'
)
SELECT grid, hour_start, pricing_signal, predicted_utilization_rate,
       ends[1] AS utilization_low, ends[2] AS utilization_high, prices[1] AS tariff_low, prices[2] AS tariff_high,
       signals = [pricing_signal, pricing_signal] AS signal_is_firm,
       coalesce(excess BETWEEN -above AND below, true) AS covered
FROM ranges
