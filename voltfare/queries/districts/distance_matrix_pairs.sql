-- uses: zone_lists
SELECT src.folder_id, src.grid AS src_grid, dst.grid AS dst_grid, coalesce(c.number, 0) AS distance
FROM zone_lists src
JOIN zone_lists dst ON dst.folder_id = src.folder_id
LEFT JOIN (FROM file_cells WHERE file_name = 'distance.csv') c
    ON c.folder_id = src.folder_id AND c.position = src.zone_no AND c.grid = dst.grid
WHERE src.folder_id IN (SELECT folder_id FROM file_lines WHERE file_name = 'distance.csv')
