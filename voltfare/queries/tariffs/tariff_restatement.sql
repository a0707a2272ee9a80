-- uses: metered_tariffs
SELECT f.grid, f.hour_start, f.late_readings,
       coalesce(p.signal, 'BASELINE') AS published_signal, coalesce(p.tariff, 15) AS published_tariff,
       f.signal AS final_signal, f.tariff AS final_tariff
FROM metered_tariffs f
LEFT JOIN metered_tariffs p ON p.version = 'published' AND p.grid = f.grid AND p.hour_start = f.hour_start
WHERE f.version = 'final' AND abs(final_tariff - published_tariff) > 1e-6
