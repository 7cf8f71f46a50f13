WITH break_ins AS (
    SELECT login.event_id, agent_ip, source_ip, login.user_name, login.event_time,
        count(*) AS prior_failures
    FROM telemetry login JOIN telemetry failure USING (agent_ip, source_ip)
    WHERE login.event_type = 'auth_success' AND failure.event_type = 'auth_failure'
        AND failure.event_time < login.event_time
        AND failure.event_time >= login.event_time - INTERVAL 600 SECONDS
    GROUP BY ALL
    HAVING prior_failures >= 5
), escalated AS (
    SELECT login.*, sudo.event_id AS sudo_id, sudo.event_time AS sudo_time
    FROM break_ins login
    LEFT JOIN (SELECT * FROM telemetry WHERE event_type = 'sudo_command') sudo
        ON sudo.agent_ip = login.agent_ip AND sudo.user_name = login.user_name
        AND sudo.event_time > login.event_time
        AND sudo.event_time < login.event_time + INTERVAL 120 SECONDS
    QUALIFY row_number() OVER (PARTITION BY login.event_id ORDER BY sudo_time, sudo_id) = 1
), watched AS (
    SELECT * FROM telemetry
    WHERE event_type = 'network_connection'
        AND regexp_matches(remote_address, ':(22|23|445|1433|3306|3389|5432|5900)$')
)
SELECT login.event_id AS login_id, login.agent_ip, login.source_ip, login.user_name,
    login.event_time AS login_time, prior_failures, sudo_id, watched.event_id AS connection_id,
    1 + (sudo_id IS NOT NULL)::INT + (connection_id IS NOT NULL)::INT AS stage
FROM escalated login
LEFT JOIN watched ON watched.agent_ip = login.agent_ip AND watched.event_time > sudo_time
    AND watched.event_time <= sudo_time + INTERVAL 600 SECONDS
QUALIFY row_number() OVER (PARTITION BY login_id ORDER BY watched.event_time, connection_id) = 1
