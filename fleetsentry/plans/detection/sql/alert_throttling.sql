WITH RECURSIVE single_alerts AS (
    SELECT *, if(event_type = 'process', 'HIGH_CPU', 'SUSPICIOUS_PORT') AS alert_type
    FROM telemetry
    WHERE event_type = 'process' AND cpu_p > 50
        OR event_type = 'network_connection'
            AND regexp_matches(remote_address, ':(22|23|445|1433|3306|3389|5432|5900)$')
), notified AS (
    SELECT agent_ip, alert_type, min(event_time) AS notified_at
    FROM single_alerts GROUP BY agent_ip, alert_type
    UNION ALL
    SELECT agent_ip, alert_type, min(event_time)
    FROM notified JOIN single_alerts USING (agent_ip, alert_type)
    WHERE event_time >= notified_at + INTERVAL 1800 SECONDS
    GROUP BY agent_ip, alert_type
)
SELECT first(event_id ORDER BY event_time, event_id) AS event_id, agent_ip, alert_type, notified_at,
    count(*) - 1 AS n_suppressed
FROM notified JOIN single_alerts USING (agent_ip, alert_type)
WHERE event_time >= notified_at AND event_time < notified_at + INTERVAL 1800 SECONDS
GROUP BY agent_ip, alert_type, notified_at
