WITH failed AS (
    SELECT *, lag(event_time) OVER (PARTITION BY source_ip ORDER BY event_time) AS previous
    FROM telemetry
    WHERE event_type = 'auth_failure' AND source_ip IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (event_time > previous + INTERVAL 300 SECONDS)
        OVER (PARTITION BY source_ip ORDER BY event_time) AS attack
    FROM failed
)
SELECT source_ip, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS failures,
    count(DISTINCT user_name) AS n_users, count(DISTINCT agent_ip) AS n_hosts
FROM numbered
GROUP BY source_ip, attack
HAVING failures >= 5 AND last_time + INTERVAL 900 SECONDS <= (SELECT max(event_time) FROM failed)
