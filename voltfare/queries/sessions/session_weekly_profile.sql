-- uses: stream_session_profile
SELECT * EXCLUDE (active_hours) FROM stream_session_profile
