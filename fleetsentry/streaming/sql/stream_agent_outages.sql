SELECT agent_ip, received_at AS last_seen, received_at + INTERVAL 30 SECONDS AS offline_at,
    lead(received_at) OVER (PARTITION BY agent_ip ORDER BY received_at) AS back_at
FROM agent_calls
WHERE agent_ip IS NOT NULL
QUALIFY coalesce(back_at, max(received_at) OVER ()) > offline_at
