WITH starts AS (
    SELECT DISTINCT agent_ip, remote_address, min(event_time) AS started
    FROM telemetry
    WHERE event_type = 'network_connection' AND agent_ip IS NOT NULL AND event_time IS NOT NULL
        AND local_address IS NOT NULL AND remote_address IS NOT NULL
    GROUP BY agent_ip, local_address, remote_address
), gaps AS (
    SELECT *, epoch(started - lag(started) OVER (
        PARTITION BY agent_ip, remote_address ORDER BY started)) AS gap
    FROM starts
)
SELECT agent_ip, remote_address, count(*) AS n_starts, min(started) AS first_start,
    max(started) AS last_start, avg(gap) AS mean_gap, stddev_pop(gap) AS gap_sd
FROM gaps
GROUP BY ALL
HAVING n_starts >= 8 AND mean_gap >= 30 AND gap_sd <= 0.15 * mean_gap
