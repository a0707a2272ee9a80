-- uses: time_filled_cells, listed_edges
WITH around AS (
    SELECT e.node_id AS grid, c.hour_start, c.measure, avg(c.value) AS mean
    FROM listed_edges e JOIN time_filled_cells c ON c.grid = e.to_grid
    WHERE e.weight > 0
    GROUP BY ALL
), after_neighbors AS (
    SELECT grid, hour_start, measure, coalesce(value, mean) AS value,
           coalesce(source, CASE WHEN mean IS NOT NULL THEN 'neighbor' END) AS source
    FROM time_filled_cells LEFT JOIN around USING (grid, hour_start, measure)
), settled AS (
    SELECT grid, hour_start, measure, coalesce(value, middle) AS value,
           coalesce(source, CASE WHEN middle IS NULL THEN 'missing' ELSE 'median' END) AS source
    FROM after_neighbors
    JOIN (SELECT measure, median(value) AS middle FROM after_neighbors GROUP BY measure) USING (measure)
)
SELECT grid, hour_start,
       max(value) FILTER (measure = 'volume_kwh') AS volume_kwh,
       max(value) FILTER (measure = 'charging_duration_hours') AS charging_duration_hours,
       max(value) FILTER (measure = 'busy_piles') AS busy_piles,
       max(value) FILTER (measure = 'historical_price_multiplier') AS historical_price_multiplier,
       max(source) FILTER (measure = 'volume_kwh') AS volume_source,
       max(source) FILTER (measure = 'charging_duration_hours') AS duration_source,
       max(source) FILTER (measure = 'busy_piles') AS occupancy_source,
       max(source) FILTER (measure = 'historical_price_multiplier') AS price_source
FROM settled
GROUP BY grid, hour_start
