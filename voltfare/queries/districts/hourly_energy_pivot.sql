-- uses: wide_to_hourly, zone_lists
SELECT folder_id, hour_start, list(grid ORDER BY zone_no) AS grids, list(volume_kwh ORDER BY zone_no) AS volume_kwh
FROM (SELECT DISTINCT folder_id, hour_start FROM wide_to_hourly)
JOIN zone_lists USING (folder_id)
LEFT JOIN wide_to_hourly USING (folder_id, hour_start, grid)
GROUP BY folder_id, hour_start
