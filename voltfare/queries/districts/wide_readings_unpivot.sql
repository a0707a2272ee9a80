-- uses: file_cells
WITH parts AS (
    PIVOT (SELECT folder_id, position AS tick, name, whole FROM file_cells WHERE file_name = 'time.csv')
    ON name IN ('year', 'month', 'day', 'hour', 'minute', 'second') USING max(whole)
), times AS (
    SELECT folder_id, tick, try(make_timestamp(year, month, day, hour, minute, second)) AS reading_time
    FROM parts
    WHERE year BETWEEN 1 AND 9999 AND hour < 24 AND minute < 60 AND second < 60
), ticks AS (
    SELECT folder_id, file_name, line_no, whole AS tick
    FROM file_cells
    WHERE file_name IN ('volume.csv', 'duration.csv', 'occupancy.csv', 'price.csv')
      AND name = 'timestamp' AND whole IS NOT NULL
)
SELECT folder_id, replace(file_name, '.csv', '') AS measure, line_no, grid, tick, reading_time, number AS reading
FROM file_cells JOIN ticks USING (folder_id, file_name, line_no) LEFT JOIN times USING (folder_id, tick)
WHERE grid IS NOT NULL
