-- The non-empty lines as trimmed cells. The header has position 0.
SELECT folder_id, file_name, line_no,
       list_transform(string_split(line_text, ','), lambda cell: trim(cell, ' ')) AS cells,
       row_number() OVER (PARTITION BY folder_id, file_name ORDER BY line_no) - 1 AS position
FROM export_lines
WHERE line_text <> ''
