WITH series AS (
    SELECT agent_ip, event_time, max(cpu_p) AS cpu_p
    FROM cpu_samples
    WHERE agent_ip IS NOT NULL AND event_time IS NOT NULL AND cpu_p IS NOT NULL
    GROUP BY ALL
)
SELECT busy.agent_ip, busy.event_time, busy.cpu_p AS host_cpu, seen.event_time AS snapshot_time,
    event_id AS process_event_id, pid, command, seen.cpu_p AS process_cpu
FROM (SELECT * FROM series WHERE cpu_p > 80) busy
LEFT JOIN (SELECT * FROM telemetry WHERE event_type = 'process' AND cpu_p IS NOT NULL) seen
    ON seen.agent_ip = busy.agent_ip
    AND seen.event_time BETWEEN busy.event_time - INTERVAL 30 SECONDS AND busy.event_time
QUALIFY row_number() OVER (
    PARTITION BY busy.agent_ip, busy.event_time
    ORDER BY snapshot_time DESC, process_cpu DESC, event_id) = 1
