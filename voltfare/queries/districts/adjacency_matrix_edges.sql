-- uses: zone_lists
WITH sources AS (
    SELECT folder_id, file_name, whole AS src_grid, min(line_no) AS line_no
    FROM file_cells
    WHERE file_name = 'adj.csv' AND is_id
    GROUP BY ALL
)
SELECT folder_id, src_grid, grid AS dst_grid, number AS weight
FROM sources JOIN file_cells USING (folder_id, file_name, line_no)
SEMI JOIN zone_lists USING (folder_id, grid)
SEMI JOIN (SELECT folder_id, grid AS src_grid FROM zone_lists) USING (folder_id, src_grid)
WHERE number <> 0
