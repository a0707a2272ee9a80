-- uses: file_cells
WITH kinds (file_name, required, needs_zones) AS (
    VALUES ('information.csv',
            string_split('num,grid,count,fast_count,slow_count,area,lon,la,CBD,dynamic_pricing', ','), false),
           ('time.csv', ['year', 'month', 'day', 'hour', 'minute', 'second'], false),
           ('stations.csv', ['latitude', 'longitude', 'fast', 'slow', 'count'], false),
           ('volume.csv', ['timestamp'], true), ('duration.csv', ['timestamp'], true),
           ('occupancy.csv', ['timestamp'], true), ('price.csv', ['timestamp'], true),
           ('adj.csv', [], true), ('distance.csv', [], true)
), expected AS (
    SELECT folder_id, unnest((SELECT list(file_name) FROM kinds)) AS file_name
    FROM (SELECT DISTINCT folder_id FROM export_lines)
), headers AS (
    SELECT folder_id, file_name, list(name) AS names, count(grid) AS zones,
           count(*) AS width FROM file_columns GROUP BY ALL
), lines AS (
    SELECT folder_id, file_name, count(*) AS total, count(*) FILTER (len(cells) <> width) AS ragged
    FROM file_lines JOIN headers USING (folder_id, file_name)
    WHERE position > 0
    GROUP BY ALL
), flaws AS (
    SELECT folder_id, file_name, count(*) AS bad FROM file_cells WHERE cell <> '' AND number IS NULL GROUP BY ALL
)
SELECT folder_id, file_name,
       CASE WHEN width IS NULL THEN 'missing'
            WHEN NOT list_has_all(names, required) OR (needs_zones AND zones = 0) THEN 'bad_header' ELSE 'ok' END
                AS status,
       coalesce(width, 0)::INTEGER AS header_columns, coalesce(total, 0) AS data_lines,
       coalesce(ragged, 0) AS ragged_lines, coalesce(bad, 0) AS bad_cells,
       bool_and(status = 'ok') OVER (PARTITION BY folder_id) AS folder_complete
FROM expected
JOIN kinds USING (file_name)
LEFT JOIN headers USING (folder_id, file_name)
LEFT JOIN lines USING (folder_id, file_name)
LEFT JOIN flaws USING (folder_id, file_name)
