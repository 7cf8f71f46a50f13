WITH first_registrations AS (
    SELECT agent_ip, hostname, os, os_version, arch, received_at AS registered_at
    FROM agent_calls
    WHERE kind = 'register' AND agent_ip IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY agent_ip ORDER BY received_at, seq) = 1
), known AS (
    SELECT * FROM agents WHERE agent_ip IS NOT NULL
    UNION ALL
    SELECT *, registered_at FROM first_registrations ANTI JOIN agents USING (agent_ip)
), heard AS (
    SELECT agent_ip, max(received_at) AS heard_at
    FROM agent_calls WHERE kind IN ('register', 'heartbeat') GROUP BY ALL
)
SELECT known.* REPLACE (greatest(last_heartbeat, heard_at) AS last_heartbeat)
FROM known LEFT JOIN heard USING (agent_ip)
