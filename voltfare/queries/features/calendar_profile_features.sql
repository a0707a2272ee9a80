-- uses: hourly_measures, session_weekly_profile
WITH slotted AS (
    SELECT grid, hour_start, hour(hour_start)::INTEGER AS hour, (isodow(hour_start) - 1)::INTEGER AS dayofweek
    FROM hourly_measures
)
SELECT grid, hour_start, hour, dayofweek,
       (dayofweek IN (5, 6))::INTEGER AS is_weekend,
       (hour BETWEEN 8 AND 10 OR hour BETWEEN 17 AND 21)::INTEGER AS is_peak_hour,
       sin(2 * pi() * hour / 24) AS sin_hour, cos(2 * pi() * hour / 24) AS cos_hour,
       coalesce(profile_sessions, median(profile_sessions) OVER ()) AS profile_sessions,
       coalesce(profile_energy_kwh, median(profile_energy_kwh) OVER ()) AS profile_energy_kwh,
       coalesce(profile_duration_hours, median(profile_duration_hours) OVER ()) AS profile_duration_hours,
       coalesce(profile_unique_stations, median(profile_unique_stations) OVER ()) AS profile_unique_stations
FROM slotted LEFT JOIN session_weekly_profile USING (dayofweek, hour)
