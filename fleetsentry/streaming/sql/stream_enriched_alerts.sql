WITH single_alerts AS (
    SELECT *, if(event_type = 'process', 'HIGH_CPU', 'SUSPICIOUS_PORT') AS alert_type
    FROM telemetry
    WHERE event_type = 'process' AND cpu_p > 50
        OR event_type = 'network_connection'
            AND regexp_matches(remote_address, ':(22|23|445|1433|3306|3389|5432|5900)$')
)
SELECT event_id, alert_type, event_time, agent_ip,
    if(alert_type = 'HIGH_CPU', command, remote_address) AS detail,
    agents.agent_ip IS NOT NULL AS registered, agents.hostname AS registry_hostname, os
FROM single_alerts LEFT JOIN agents USING (agent_ip)
