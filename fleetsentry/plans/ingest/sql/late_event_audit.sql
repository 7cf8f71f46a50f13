WITH arrivals AS (
    SELECT event_id, event_type, agent_ip, event_time,
        max(event_time) OVER (
            PARTITION BY event_type ORDER BY received_at, event_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM telemetry
    WHERE event_type IS NOT NULL AND event_time IS NOT NULL
)
SELECT *, (epoch_us(newest_before) - epoch_us(event_time)) // 1000000 AS behind_seconds
FROM arrivals
WHERE event_time < newest_before - INTERVAL 600 SECONDS
