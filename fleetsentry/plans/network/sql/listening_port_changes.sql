WITH snapshots AS (
    SELECT agent_ip, event_time, list(DISTINCT local_address) AS addresses
    FROM telemetry
    WHERE event_type = 'listening_port'
        AND agent_ip IS NOT NULL AND event_time IS NOT NULL AND local_address IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT *, lag(addresses) OVER by_time AS earlier, lag(event_time) OVER by_time AS previous_time
    FROM snapshots
    WINDOW by_time AS (PARTITION BY agent_ip ORDER BY event_time)
)
SELECT agent_ip, event_time, local_address,
    if(list_contains(addresses, local_address), 'opened', 'closed') AS change_kind, previous_time
FROM (SELECT *, unnest(list_concat(addresses, earlier)) AS local_address FROM steps)
WHERE list_contains(addresses, local_address) <> list_contains(earlier, local_address)
