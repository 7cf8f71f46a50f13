SELECT 'PRIV_ESCALATION' AS alert_type, login.event_id AS login_id, sudo.event_id AS sudo_id,
    agent_ip, user_name, login.source_ip, sudo.command,
    login.event_time AS login_time, sudo.event_time AS sudo_time
FROM telemetry login JOIN telemetry sudo USING (agent_ip, user_name)
WHERE login.event_type = 'auth_success' AND sudo.event_type = 'sudo_command'
    AND sudo_time > login_time AND sudo_time < login_time + INTERVAL 120 SECONDS
