-- By brute force: every valid station looks at every zone.
SELECT s.station_id, nearest.grid, nearest.distance_km, s.fast, s.slow, s.pile_count
FROM (
    FROM stations
    WHERE isfinite(latitude) AND isfinite(longitude) AND fast IS NOT NULL AND slow IS NOT NULL
        AND pile_count IS NOT NULL
) s, LATERAL (
    SELECT z.grid, 2 * 6371 * asin(sqrt(least(1, greatest(0,
               pow(sin((radians(s.latitude) - radians(z.la)) / 2), 2)
               + cos(radians(s.latitude)) * cos(radians(z.la))
                   * pow(sin((radians(s.longitude) - radians(z.lon)) / 2), 2)
           )))) AS distance_km
    FROM zones z
    WHERE isfinite(z.la) AND isfinite(z.lon)
    ORDER BY distance_km, z.grid
    LIMIT 1
) nearest
