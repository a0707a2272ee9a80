-- uses: timed_readings
WITH latest AS (
    SELECT grid, max(reading_time) AS last_seen, max(reading_time) FILTER (value IS NOT NULL) AS reading_time,
           first(value ORDER BY reading_time DESC, received_at DESC, value DESC) FILTER (value IS NOT NULL)
               AS busy_piles
    FROM timed_readings
    WHERE feed = 'occupancy' AND hour_start IS NOT NULL
    GROUP BY grid
)
SELECT latest.*, if(busy_piles / p < 0, 0, busy_piles / p) AS occupancy_density,
       if(busy_piles < p, 0, busy_piles - p) + greatest(occupancy_density - 0.85, 0) * p * 0.25 AS queue_length_proxy
FROM latest LEFT JOIN (SELECT grid, pile_count AS p FROM zones WHERE pile_count > 0) USING (grid)
