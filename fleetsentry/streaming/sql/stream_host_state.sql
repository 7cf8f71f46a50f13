SELECT agent_ip, count(*) AS n_events, max(event_time) AS last_seen,
    arg_max(mem_used_percent, (event_time, event_id)) FILTER (event_type = 'memory_detail')
        AS mem_used_percent,
    max(event_time) FILTER (event_type = 'auth_success') AS login_time,
    arg_max_null(user_name, (event_time, event_id)) FILTER (event_type = 'auth_success')
        AS login_user,
    arg_max_null(source_ip, (event_time, event_id)) FILTER (event_type = 'auth_success')
        AS login_source
FROM telemetry
WHERE agent_ip IS NOT NULL AND event_time IS NOT NULL
GROUP BY agent_ip
