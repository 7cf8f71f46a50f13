WITH firsts AS (
    SELECT user_name, source_ip, event_id, event_time AS first_time, agent_ip
    FROM telemetry
    WHERE event_type = 'auth_success'
        AND user_name IS NOT NULL AND source_ip IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_name, source_ip ORDER BY event_time, event_id) = 1
)
SELECT *, rank() OVER (PARTITION BY user_name ORDER BY first_time) - 1 AS known_sources
FROM firsts
QUALIFY first_time >= min(first_time) OVER (PARTITION BY user_name) + INTERVAL 24 HOURS
