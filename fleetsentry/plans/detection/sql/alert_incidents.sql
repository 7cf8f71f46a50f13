WITH single_alerts AS (
    SELECT *, if(event_type = 'process', 'HIGH_CPU', 'SUSPICIOUS_PORT') AS alert_type
    FROM telemetry
    WHERE event_type = 'process' AND cpu_p > 50
        OR event_type = 'network_connection'
            AND regexp_matches(remote_address, ':(22|23|445|1433|3306|3389|5432|5900)$')
), alerts AS (
    SELECT agent_ip, event_time, alert_type FROM single_alerts
    WHERE agent_ip IS NOT NULL AND event_time IS NOT NULL
    UNION ALL
    SELECT agent_ip, sudo.event_time, 'PRIV_ESCALATION'
    FROM telemetry login JOIN telemetry sudo USING (agent_ip, user_name)
    WHERE login.event_type = 'auth_success' AND sudo.event_type = 'sudo_command'
        AND sudo.event_time > login.event_time
        AND sudo.event_time < login.event_time + INTERVAL 120 SECONDS
), spaced AS (
    SELECT *, lag(event_time) OVER (PARTITION BY agent_ip ORDER BY event_time) AS previous
    FROM alerts
), numbered AS (
    SELECT *, count(*) FILTER (event_time > previous + INTERVAL 600 SECONDS)
        OVER (PARTITION BY agent_ip ORDER BY event_time) AS incident
    FROM spaced
)
SELECT agent_ip, min(event_time) AS opened_at, max(event_time) AS closed_at, count(*) AS n_alerts,
    list_sort(list(DISTINCT alert_type)) AS alert_types
FROM numbered
GROUP BY agent_ip, incident
