-- One row per data line and header cell, with the cell as text, as an integer and as a number.
-- uses: file_columns
SELECT * EXCLUDE (cells), coalesce(cells[place], '') AS cell,
       CASE WHEN regexp_full_match(cell, '\d{1,18}') THEN try_cast(cell AS BIGINT) END AS whole,
       CASE WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(cell AS DOUBLE))
            THEN try_cast(cell AS DOUBLE) END AS number
FROM file_lines JOIN file_columns USING (folder_id, file_name)
WHERE position > 0
