-- uses: next_hour_targets
SELECT grid, hour_start,
       if(row_number() OVER (ORDER BY grid DESC, hour_start DESC) <= ceil(count(*) OVER () / 5), 'test', 'train')
           AS zone_order_split,
       if(row_number() OVER (ORDER BY hour_start DESC, grid DESC) <= ceil(count(*) OVER () / 5), 'test', 'train')
           AS time_order_split
FROM next_hour_targets
