WITH hostile AS (
    SELECT source_ip FROM source_verdicts WHERE source_ip IS NOT NULL AND hostile IS NOT NULL
    GROUP BY source_ip HAVING arg_max(hostile, (reviewed_at, verdict_id))
), contacts AS (
    SELECT agent_ip, event_type, event_time, user_name,
        if(event_type = 'network_connection',
            regexp_replace(regexp_replace(remote_address, ':[^:]*$', ''), '(?s)^\[(.*)\]$', '\1'),
            source_ip) AS source_ip
    FROM telemetry WHERE event_type IN ('auth_failure', 'auth_success', 'network_connection')
)
SELECT source_ip, agent_ip,
    count(*) FILTER (event_type = 'auth_failure') AS failures,
    count(*) FILTER (event_type = 'auth_success') AS logins,
    count(*) FILTER (event_type = 'network_connection') AS connections,
    list_sort(list_distinct(list(if(event_type = 'auth_success', user_name, NULL)))) AS accounts,
    min(event_time) AS first_seen, max(event_time) AS last_seen
FROM contacts SEMI JOIN hostile USING (source_ip)
GROUP BY source_ip, agent_ip
