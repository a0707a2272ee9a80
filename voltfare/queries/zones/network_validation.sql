-- uses: timed_readings, listed_edges
WITH counts AS (
    SELECT grid, count(*) AS readings FROM timed_readings GROUP BY grid
), links AS (
    SELECT node_id, to_grid FROM listed_edges WHERE weight > 0 AND node_id <> to_grid
), placed AS (
    FROM zones WHERE isfinite(lon) AND isfinite(la)
), issues AS (
    SELECT grid, 'unlisted' AS issue FROM counts ANTI JOIN zones USING (grid)
    UNION SELECT grid, 'no_readings' FROM zones ANTI JOIN counts USING (grid)
    UNION SELECT grid, 'no_capacity' FROM zones WHERE pile_count IS NULL OR pile_count < 1
    UNION SELECT grid, 'count_mismatch' FROM zones WHERE pile_count <> fast_count::BIGINT + slow_count
    UNION SELECT grid, 'no_position' FROM zones ANTI JOIN placed USING (grid)
    UNION SELECT a.grid, 'shared_position' FROM placed a JOIN placed b USING (lon, la) WHERE b.grid < a.grid
    UNION SELECT grid, 'isolated' FROM zones WHERE grid NOT IN (SELECT unnest([node_id, to_grid]) FROM links)
    UNION SELECT node_id, 'one_way_edge' FROM (FROM links EXCEPT SELECT to_grid, node_id FROM links)
)
SELECT grid, issue, coalesce(readings, 0) AS readings FROM issues LEFT JOIN counts USING (grid)
