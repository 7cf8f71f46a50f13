WITH counts AS (
    SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, event_type, agent_ip,
        count(*) AS n_events
    FROM telemetry
    WHERE event_time IS NOT NULL AND event_type IS NOT NULL AND agent_ip IS NOT NULL
    GROUP BY ALL
)
SELECT hour_start, event_type,
    row_number() OVER (panel ORDER BY n_events DESC, agent_ip)::INT AS host_rank,
    agent_ip, n_events, (sum(n_events) OVER panel)::BIGINT AS bucket_events
FROM counts
WINDOW panel AS (PARTITION BY hour_start, event_type)
QUALIFY host_rank <= 5
