-- Each folder's zones, numbered in order of first appearance.
-- uses: file_cells
SELECT folder_id, whole AS grid, row_number() OVER (PARTITION BY folder_id ORDER BY min(line_no)) AS zone_no
FROM file_cells
WHERE file_name = 'information.csv' AND name = 'grid' AND whole IS NOT NULL
GROUP BY folder_id, whole
