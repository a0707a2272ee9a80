-- uses: clean_sessions
SELECT date_trunc('hour', connection_time) AS hour_start, count(session_id) AS sessions,
       sum(kwh_delivered) AS energy_kwh, sum(connection_duration_hours) AS duration_hours,
       count(DISTINCT station_code) AS unique_stations
FROM clean_sessions
GROUP BY ALL
