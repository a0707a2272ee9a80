-- uses: hourly_measures
WITH centred AS (
    SELECT grid, cbd,
           ln(historical_price_multiplier) - avg(ln(historical_price_multiplier)) OVER alike AS x,
           ln(volume_kwh) - avg(ln(volume_kwh)) OVER alike AS y
    FROM hourly_measures JOIN zones USING (grid)
    WHERE dynamic_pricing = 1 AND volume_kwh > 0 AND historical_price_multiplier > 0
    WINDOW alike AS (PARTITION BY grid, hour(hour_start), isodow(hour_start) >= 6)
)
SELECT segment, count(DISTINCT grid) AS zone_count, count(grid) AS zone_hours,
       CASE WHEN sum(x * x) >= 1e-9 THEN sum(x * y) / sum(x * x) END AS elasticity
FROM (VALUES ('all'), ('cbd'), ('other')) AS segments (segment)
LEFT JOIN centred ON segment IN ('all', if(cbd = 1, 'cbd', 'other'))
GROUP BY segment
