-- The tariff of each zone-hour from its own charging time: 'final' from all readings, 'published' from the punctual.
-- uses: timed_readings
WITH versions AS (
    SELECT *, received_at > hour_start + INTERVAL 65 MINUTE AS late, unnest(['published', 'final']) AS version
    FROM timed_readings JOIN zones USING (grid)
    WHERE feed = 'duration' AND pile_count > 0 AND hour_start IS NOT NULL
), loads AS (
    SELECT grid, hour_start, version, count(*) FILTER (late) AS late_readings,
           least(1.5, greatest(0, sum(coalesce(value, 0)) / pile_count)) AS u
    FROM versions
    WHERE version = 'final' OR NOT late
    GROUP BY grid, hour_start, version, pile_count
)
SELECT *, 1 / (1 + exp(-12 * (u - 0.8))) AS c,
       CASE WHEN u > 0.8 THEN 'SURGE' WHEN u < 0.3 THEN 'DISCOUNT' ELSE 'BASELINE' END AS signal,
       15 * least(1.45, greatest(0.85, CASE signal WHEN 'SURGE' THEN 1 + 0.75 * (u - 0.8) + 0.28 * c
                                                   WHEN 'DISCOUNT' THEN 1 - 0.12 * (0.3 - u) / 0.3 ELSE 1 END))
                                                       AS tariff
FROM loads
