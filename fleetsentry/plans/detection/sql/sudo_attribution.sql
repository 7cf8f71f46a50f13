SELECT sudo.event_id AS sudo_id, sudo.agent_ip, sudo.user_name, sudo.command,
    sudo.event_time AS sudo_time, login.event_id AS login_id, login.event_time AS login_time,
    login.source_ip
FROM (SELECT * FROM telemetry WHERE event_type = 'sudo_command') sudo
LEFT JOIN (SELECT * FROM telemetry WHERE event_type = 'auth_success') login
    ON login.agent_ip = sudo.agent_ip AND login.user_name = sudo.user_name
    AND login.event_time BETWEEN sudo.event_time - INTERVAL 12 HOURS AND sudo.event_time
QUALIFY row_number() OVER (PARTITION BY sudo_id ORDER BY login_time DESC, login_id DESC) = 1
