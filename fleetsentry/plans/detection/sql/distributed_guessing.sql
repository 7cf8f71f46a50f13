WITH sources AS (
    SELECT agent_ip, user_name, time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, source_ip,
        count(*) AS tries
    FROM telemetry
    WHERE event_type = 'auth_failure' AND agent_ip IS NOT NULL AND user_name IS NOT NULL
        AND source_ip IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT agent_ip, user_name, hour_start, count(*) AS n_sources, sum(tries)::BIGINT AS failures,
    first(source_ip ORDER BY tries DESC, source_ip) AS top_source, max(tries) AS top_failures
FROM sources
GROUP BY ALL
HAVING n_sources >= 5
