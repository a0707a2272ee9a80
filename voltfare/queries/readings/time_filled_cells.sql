-- One row per zone-hour and measure, filled forward and backward; source is null where that did not help.
-- uses: hourly_measures
WITH cells AS (
    FROM hourly_measures UNPIVOT INCLUDE NULLS (
        own FOR measure IN (volume_kwh, charging_duration_hours, busy_piles, historical_price_multiplier)
    )
), known AS (
    FROM cells WHERE own IS NOT NULL
)
SELECT c.grid, c.hour_start, c.measure, coalesce(earlier.own, later.own) AS value,
       CASE WHEN c.own IS NOT NULL THEN 'observed'
            WHEN earlier.own IS NOT NULL THEN 'forward'
            WHEN later.own IS NOT NULL THEN 'backward' END AS source
FROM cells c
ASOF LEFT JOIN known earlier
    ON c.grid = earlier.grid AND c.measure = earlier.measure AND c.hour_start >= earlier.hour_start
ASOF LEFT JOIN known later
    ON c.grid = later.grid AND c.measure = later.measure AND c.hour_start <= later.hour_start
