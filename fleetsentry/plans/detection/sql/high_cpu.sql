SELECT 'HIGH_CPU' AS alert_type, event_id, agent_ip, command, cpu_p, event_time
FROM telemetry
WHERE event_type = 'process' AND cpu_p > 50
