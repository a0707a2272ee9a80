-- uses: parsed_sessions
SELECT session_id, station_code, connection_time, disconnect_time, done_charging_time, kwh_delivered,
       least(greatest(date_diff('second', connection_time, disconnect_time) / 3600, 0), 48) AS connection_duration_hours
FROM parsed_sessions
WHERE connection_time IS NOT NULL AND disconnect_time IS NOT NULL
