WITH RECURSIVE break_ins AS (
    SELECT login.event_id, agent_ip, source_ip, login.user_name, login.event_time,
        count(*) AS prior_failures
    FROM telemetry login JOIN telemetry failure USING (agent_ip, source_ip)
    WHERE login.event_type = 'auth_success' AND failure.event_type = 'auth_failure'
        AND failure.event_time < login.event_time
        AND failure.event_time >= login.event_time - INTERVAL 600 SECONDS
    GROUP BY ALL
    HAVING prior_failures >= 5
), trails AS (
    SELECT event_id, agent_ip, event_time, 0 AS hops FROM break_ins
    UNION
    SELECT login.event_id, login.agent_ip, login.event_time, hops + 1
    FROM trails JOIN telemetry login ON login.source_ip = trails.agent_ip
    WHERE login.event_type = 'auth_success' AND login.agent_ip IS NOT NULL
        AND login.event_time > trails.event_time
)
SELECT agent_ip, min(event_time) AS reached_at,
    first(event_id ORDER BY event_time, event_id) AS via_event_id, min(hops) AS min_hops
FROM trails
GROUP BY ALL
