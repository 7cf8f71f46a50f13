SELECT source_ip, time_bucket(INTERVAL 5 MINUTES, event_time) AS window_start, count(*) AS failures,
    max(event_time) AS last_failure
FROM telemetry
WHERE event_type = 'auth_failure' AND source_ip IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
HAVING failures >= 5
