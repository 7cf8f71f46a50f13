SELECT 'SUSPICIOUS_PORT' AS alert_type, event_id, agent_ip, remote_address,
    regexp_extract(remote_address, ':(22|23|445|1433|3306|3389|5432|5900)$', 1) AS suspicious_port,
    event_time
FROM telemetry
WHERE event_type = 'network_connection' AND suspicious_port <> ''
