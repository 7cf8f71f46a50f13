WITH lines AS (
    SELECT * FROM raw_lines WHERE agent_ip IS NOT NULL AND collected_at IS NOT NULL AND line <> ''
), records AS (
    SELECT agent_ip, collected_at, unnest([
        CASE WHEN tag IN ('syslog', 'auth') THEN 'syslog' END,
        CASE WHEN tag = 'ss' AND contains(line, 'LISTEN') THEN 'listening_port' END,
        CASE
            WHEN tag = 'auth' AND contains(line, 'Failed password') THEN 'auth_failure'
            WHEN tag = 'auth' AND contains(line, 'Accepted password') THEN 'auth_success'
            WHEN tag = 'auth' AND contains(line, 'sudo:') AND contains(line, 'COMMAND=')
                THEN 'sudo_command'
            WHEN tag = 'ps' AND regexp_extract_all(line, '[^ \t]+')[2] <> 'PID' THEN 'process'
            WHEN tag = 'ss' AND contains(line, 'ESTAB') THEN 'network_connection'
            WHEN tag = 'df' AND starts_with(line, '/dev') THEN 'disk_usage'
            WHEN tag = 'agent' AND strlen(line) <= 512000 THEN 'agent_log'
        END]) AS record_type
    FROM lines
    UNION ALL
    SELECT DISTINCT agent_ip, collected_at, 'memory_detail' FROM lines WHERE tag = 'meminfo'
)
SELECT agent_ip, record_type, count(*) AS n_records, min(collected_at) AS first_collected,
    max(collected_at) AS last_collected
FROM records
WHERE record_type IS NOT NULL
GROUP BY ALL
