WITH parsed AS (
    SELECT * EXCLUDE (connection_time, disconnect_time, done_charging_time, kwh_delivered),
           list_transform([trim(connection_time, ' '), trim(disconnect_time, ' '), trim(done_charging_time, ' ')],
               lambda t:
               CASE WHEN regexp_full_match(t, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun), \d\d [A-Z][a-z]{2} \d{4} '
                                              || '([01]\d|2[0-3]):[0-5]\d:[0-5]\d GMT') AND t[13:16] <> '0000'
                    THEN try_strptime(t[6:25], '%d %b %Y %H:%M:%S')
                    WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                                              || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?') AND t[1:4] <> '0000'
                    THEN try_cast(t[1:19] AS TIMESTAMP) - coalesce(try_cast(ltrim(t[20:], '+')
                        AS INTERVAL), INTERVAL 0 HOUR)
               END) AS times,
           CASE WHEN regexp_full_match(kwh_delivered, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(kwh_delivered AS DOUBLE) END AS kwh
    FROM charge_sessions
)
SELECT * EXCLUDE (times, kwh), times[1] AS connection_time, times[2] AS disconnect_time, times[3] AS done_charging_time,
       CASE WHEN isfinite(kwh) THEN kwh ELSE 0 END AS kwh_delivered
FROM parsed
