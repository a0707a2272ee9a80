-- uses: forecast_ranges
SELECT pricing_signal, count(grid) AS zone_hours, avg(covered::INT) AS coverage,
       avg(utilization_high - utilization_low) AS mean_width, avg(signal_is_firm::INT) AS firm_share
FROM (VALUES ('DISCOUNT'), ('BASELINE'), ('SURGE')) AS signals (pricing_signal)
LEFT JOIN forecast_ranges USING (pricing_signal)
GROUP BY pricing_signal
