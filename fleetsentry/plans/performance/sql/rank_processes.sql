SELECT event_id, agent_ip, event_time, pid, command, cpu_p,
    row_number() OVER (
        PARTITION BY agent_ip, event_time ORDER BY cpu_p DESC NULLS LAST, pid NULLS LAST, event_id
    )::INT AS cpu_rank
FROM telemetry
WHERE event_type = 'process' AND agent_ip IS NOT NULL AND event_time IS NOT NULL
