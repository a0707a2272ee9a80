-- uses: hourly_measures
WITH prices AS (
    SELECT grid, hour_start::DATE AS day, hour(hour_start) AS hour, historical_price_multiplier AS price,
           median(price) OVER (PARTITION BY grid, day) AS usual,
           dense_rank() OVER (PARTITION BY grid ORDER BY day) AS day_no
    FROM hourly_measures WHERE price > 0
), outstanding AS (
    SELECT * FROM prices WHERE abs(price - usual) > 0.05e0 * usual + 1e-9
), starts AS (
    SELECT grid, min(one.day) AS start_date, min(one.day_no) - 1 AS days_before
    FROM outstanding one JOIN outstanding other USING (grid, hour)
    WHERE other.day_no = one.day_no + 1
    GROUP BY grid
)
SELECT grid, start_date,
       CASE WHEN dynamic_pricing = 1 AND start_date IS NULL THEN 'no_start'
            WHEN dynamic_pricing = 1 THEN if(days_before < 2, 'no_before', 'pilot')
            WHEN dynamic_pricing = 0 THEN if(start_date IS NULL, 'control', 'unflagged_start')
            ELSE 'unknown' END AS role
FROM zones LEFT JOIN starts USING (grid)
