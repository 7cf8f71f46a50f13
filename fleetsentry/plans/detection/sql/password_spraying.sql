WITH attempts AS (
    SELECT source_ip, time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, user_name, agent_ip,
        count(*) OVER (PARTITION BY source_ip, hour_start, user_name) AS tries
    FROM telemetry
    WHERE event_type = 'auth_failure'
        AND source_ip IS NOT NULL AND user_name IS NOT NULL AND event_time IS NOT NULL
)
SELECT source_ip, hour_start, count(DISTINCT user_name) AS n_users, count(*) AS failures,
    max(tries) AS max_per_user, count(DISTINCT agent_ip) AS n_hosts
FROM attempts
GROUP BY ALL
HAVING n_users >= 10 AND max_per_user <= 3
