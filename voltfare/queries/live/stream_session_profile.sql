-- uses: session_hourly_totals
SELECT (isodow(hour_start) - 1)::INTEGER AS dayofweek, hour(hour_start)::INTEGER AS hour,
       avg(sessions) AS profile_sessions, avg(energy_kwh) AS profile_energy_kwh,
       avg(duration_hours) AS profile_duration_hours, avg(unique_stations) AS profile_unique_stations,
       count(*) AS active_hours
FROM session_hourly_totals
GROUP BY ALL
