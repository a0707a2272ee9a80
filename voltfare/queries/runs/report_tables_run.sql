-- uses: baseline_run_end_to_end, load_heatmap, hour_of_day_profile, signal_mix, tariff_histogram, top_zones
SELECT 'headline' AS report, metric AS label, value FROM baseline_run_end_to_end
UNION ALL SELECT 'load_heatmap', day_name || ' ' || name[2:], value FROM (UNPIVOT load_heatmap ON COLUMNS('^h\d\d$'))
UNION ALL SELECT 'hour_of_day_profile', printf('%02d', hour), avg_util FROM hour_of_day_profile
UNION ALL SELECT 'signal_mix', pricing_signal, share_pct FROM signal_mix
UNION ALL SELECT 'tariff_histogram', printf('%02d', bin), zone_hours FROM tariff_histogram
UNION ALL SELECT 'top_zones', grid::VARCHAR, total_mwh FROM top_zones
UNION ALL SELECT 'zone_portfolio', grid::VARCHAR, avg_utilization_rate FROM zone_portfolio
UNION ALL SELECT 'forecast_sample', 'rows', least(count(*), 5000) FROM persistence_tariffs
