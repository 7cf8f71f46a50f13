WITH sightings AS (
    SELECT *, lag(event_time) OVER (
        PARTITION BY agent_ip, protocol, local_address, remote_address ORDER BY event_time
    ) AS previous
    FROM telemetry
    WHERE event_type = 'network_connection' AND agent_ip IS NOT NULL AND event_time IS NOT NULL
        AND local_address IS NOT NULL AND remote_address IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (event_time > previous + INTERVAL 30 SECONDS) OVER (
        PARTITION BY agent_ip, protocol, local_address, remote_address ORDER BY event_time
    ) AS number
    FROM sightings
)
SELECT agent_ip, protocol, local_address, remote_address, min(event_time) AS first_seen,
    max(event_time) AS last_seen, count(DISTINCT event_time) AS n_sightings,
    min(nullif(process, '')) AS process
FROM numbered
GROUP BY agent_ip, protocol, local_address, remote_address, number
