-- uses: persistence_tariffs, listed_edges
WITH RECURSIVE surges AS (
    FROM persistence_tariffs WHERE pricing_signal = 'SURGE'
), links AS (
    SELECT unnest([node_id, to_grid]) AS here, unnest([to_grid, node_id]) AS there FROM listed_edges WHERE weight > 0
), reach AS (
    SELECT hour_start, grid, grid AS origin FROM surges
    UNION
    SELECT s.hour_start, s.grid, r.origin
    FROM reach r JOIN links ON here = r.grid JOIN surges s ON s.grid = there AND s.hour_start = r.hour_start
    WHERE r.origin < s.grid
)
SELECT hour_start, hotspot_grid, count(*) AS zone_count, sum(predicted_volume_kwh) AS predicted_volume_kwh,
       max(predicted_utilization_rate) AS peak_utilization
FROM surges JOIN (SELECT hour_start, grid, min(origin) AS hotspot_grid FROM reach GROUP BY ALL) USING (hour_start, grid)
GROUP BY hour_start, hotspot_grid
