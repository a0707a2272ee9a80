-- uses: zone_hour_features, listed_edges
WITH cells AS (
    FROM zone_hour_features UNPIVOT INCLUDE NULLS (
        x FOR feature IN (volume_kwh, utilization_rate, occupancy_density, queue_length_proxy)
    )
), incoming AS (
    SELECT e.to_grid AS grid, c.hour_start, c.feature, sum(e.weight * c.x) / nullif(sum(e.weight), 0) AS mean
    FROM listed_edges e JOIN cells c ON c.grid = e.node_id
    WHERE c.x IS NOT NULL
    GROUP BY ALL
)
SELECT grid, hour_start,
       max(coalesce(mean, x)) FILTER (feature = 'volume_kwh') AS neighbor_volume_kwh,
       max(coalesce(mean, x)) FILTER (feature = 'utilization_rate') AS neighbor_utilization_rate,
       max(coalesce(mean, x)) FILTER (feature = 'occupancy_density') AS neighbor_occupancy_density,
       max(coalesce(mean, x)) FILTER (feature = 'queue_length_proxy') AS neighbor_queue_length_proxy
FROM cells LEFT JOIN incoming USING (grid, hour_start, feature)
GROUP BY grid, hour_start
