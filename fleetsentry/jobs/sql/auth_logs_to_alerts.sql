WITH parsed AS (
    SELECT agent_ip, collected_at AS event_time,
        CASE
            WHEN contains(line, 'Failed password') THEN 'auth_failure'
            WHEN contains(line, 'Accepted password') THEN 'auth_success'
            WHEN contains(line, 'sudo:') AND contains(line, 'COMMAND=') THEN 'sudo_command'
        END AS event_type,
        nullif(if(event_type = 'sudo_command', regexp_extract(line, 'sudo: *([^ ]*)', 1),
            regexp_extract(line, 'for ([^ ]*)', 1)), '') AS user_name,
        nullif(regexp_extract(line, 'from ([^ ]*)', 1), '') AS source_ip,
        substr(line, instr(line, 'COMMAND=') + 8) AS command
    FROM raw_lines
    WHERE tag = 'auth' AND collected_at IS NOT NULL
)
SELECT 'PRIV_ESCALATION' AS alert_type, agent_ip, user_name, login.source_ip, sudo.command,
    NULL::BIGINT AS failures, login.event_time AS start_time, sudo.event_time AS end_time
FROM parsed login JOIN parsed sudo USING (agent_ip, user_name)
WHERE login.event_type = 'auth_success' AND sudo.event_type = 'sudo_command'
    AND end_time > start_time AND end_time < start_time + INTERVAL 120 SECONDS
UNION ALL
SELECT 'BRUTE_FORCE', NULL, NULL, source_ip, NULL, count(*),
    time_bucket(INTERVAL 5 MINUTES, event_time) AS window_start, window_start + INTERVAL 5 MINUTES
FROM parsed
WHERE event_type = 'auth_failure'
GROUP BY source_ip, window_start
HAVING count(*) >= 5
