WITH single_alerts AS (
    SELECT *, if(event_type = 'process', 'HIGH_CPU', 'SUSPICIOUS_PORT') AS alert_type
    FROM telemetry
    WHERE event_type = 'process' AND cpu_p > 50
        OR event_type = 'network_connection'
            AND regexp_matches(remote_address, ':(22|23|445|1433|3306|3389|5432|5900)$')
), alerts AS (
    SELECT alert_type, event_time FROM single_alerts
    UNION ALL
    SELECT 'BRUTE_FORCE', time_bucket(INTERVAL 5 MINUTES, event_time) AS window_start
    FROM telemetry WHERE event_type = 'auth_failure'
    GROUP BY source_ip, window_start HAVING count(*) >= 5
    UNION ALL
    SELECT 'PRIV_ESCALATION', sudo.event_time
    FROM telemetry login JOIN telemetry sudo USING (agent_ip, user_name)
    WHERE login.event_type = 'auth_success' AND sudo.event_type = 'sudo_command'
        AND sudo.event_time > login.event_time
        AND sudo.event_time < login.event_time + INTERVAL 120 SECONDS
)
SELECT (event_time AT TIME ZONE 'UTC')::DATE AS alert_date, alert_type, count(*) AS n_alerts,
    min(event_time) AS first_alert, max(event_time) AS last_alert
FROM alerts
WHERE event_time IS NOT NULL
GROUP BY ALL
