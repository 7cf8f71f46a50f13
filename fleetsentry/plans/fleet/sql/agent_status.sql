WITH heard AS (
    SELECT agent_ip, max(received_at) AS heard_at
    FROM agent_calls WHERE kind IN ('register', 'heartbeat') GROUP BY ALL
), known AS (
    SELECT agent_ip FROM agents UNION SELECT agent_ip FROM agent_calls WHERE kind = 'register'
), ages AS (
    SELECT agent_ip, greatest(last_heartbeat, heard_at) AS latest,
        (epoch_us((SELECT max(heard_at) FROM heard)) - epoch_us(latest)) / 1e6 AS age
    FROM known LEFT JOIN agents USING (agent_ip) LEFT JOIN heard USING (agent_ip)
    WHERE agent_ip IS NOT NULL
)
SELECT agent_ip, latest AS last_heartbeat, floor(age)::BIGINT AS silent_seconds,
    if(age <= 30, 'online', 'offline') AS status
FROM ages
