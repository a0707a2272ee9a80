-- uses: metered_tariffs
SELECT grid, hour_start, hour_start + INTERVAL 1 HOUR AS priced_hour, u AS utilization_rate,
       c AS congestion_probability, signal AS pricing_signal, tariff AS dynamic_tariff_rupee_per_kwh
FROM metered_tariffs
WHERE version = 'final'
