WITH arrivals AS (
    SELECT agent_ip, max(received_at) AS last_received, list(DISTINCT event_type) FILTER (
        received_at >= (SELECT max(received_at) FROM telemetry) - INTERVAL 24 HOURS) AS recent
    FROM telemetry
    GROUP BY agent_ip
)
SELECT agent_ip, agents.agent_ip IS NOT NULL AS registered, last_received,
    [
        name
        FOR name IN
            ['disk_usage', 'listening_port', 'memory_detail', 'network_connection', 'process']
        IF NOT coalesce(list_contains(recent, name), false)
    ] AS missing_types,
    CASE len(missing_types) WHEN 0 THEN 'complete' WHEN 5 THEN 'silent' ELSE 'partial' END
        AS coverage
FROM arrivals FULL JOIN agents USING (agent_ip)
WHERE agent_ip IS NOT NULL
