WITH first_registrations AS (
    SELECT agent_ip, hostname, os, os_version, arch, received_at AS registered_at
    FROM agent_calls
    WHERE kind = 'register' AND agent_ip IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY agent_ip ORDER BY received_at, seq) = 1
), heard AS (
    SELECT agent_ip, max(received_at) AS heard_at
    FROM agent_calls WHERE kind IN ('register', 'heartbeat') GROUP BY ALL
)
SELECT first_registrations.*, heard_at AS last_heartbeat
FROM first_registrations JOIN heard USING (agent_ip)
