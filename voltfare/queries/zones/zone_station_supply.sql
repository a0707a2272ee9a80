-- uses: station_nearest_zone
SELECT grid,
       coalesce(sum(s.pile_count), 0)::BIGINT AS nearby_station_count,
       coalesce(sum(s.fast), 0)::BIGINT AS nearby_station_fast_count,
       coalesce(sum(s.slow), 0)::BIGINT AS nearby_station_slow_count,
       coalesce(min(s.distance_km), (SELECT median(distance_km) FROM station_nearest_zone), 0)
           AS nearest_station_distance_km
FROM zones LEFT JOIN station_nearest_zone s USING (grid)
GROUP BY grid
