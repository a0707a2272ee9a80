-- One row per header cell. Only the leftmost column of a name keeps that name, and likewise for a zone.
-- uses: file_lines
WITH headed AS (
    SELECT folder_id, file_name, unnest(cells) AS header, generate_subscripts(cells, 1) AS place,
           CASE WHEN file_name IN ('adj.csv', 'distance.csv') THEN coalesce(list_position(cells, 'node_id'), 1) END
               AS id_place
    FROM file_lines
    WHERE position = 0
), zoned AS (
    SELECT *, place IS NOT DISTINCT FROM id_place AS is_id,
           CASE WHEN regexp_full_match(header, '\d{1,18}') AND NOT is_id THEN try_cast(header AS BIGINT) END AS zone
    FROM headed
)
SELECT folder_id, file_name, place, is_id,
       CASE WHEN place = min(place) OVER (PARTITION BY folder_id, file_name, header) THEN header END AS name,
       CASE WHEN place = min(place) OVER (PARTITION BY folder_id, file_name, zone) THEN zone END AS grid
FROM zoned
