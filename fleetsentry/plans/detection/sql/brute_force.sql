-- Without alert_time, which is the time of the run.
SELECT 'BRUTE_FORCE' AS alert_type, source_ip,
    time_bucket(INTERVAL 5 MINUTES, event_time) AS window_start,
    window_start + INTERVAL 5 MINUTES AS window_end, count(*) AS failures,
    coalesce(list(user_name ORDER BY user_name) FILTER (user_name IS NOT NULL), [])
        AS users_attempted
FROM telemetry
WHERE event_type = 'auth_failure' AND event_time IS NOT NULL
GROUP BY source_ip, window_start
HAVING failures >= 5
