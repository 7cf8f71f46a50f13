WITH hosts AS (
    SELECT agent_ip, list_sort(list((epoch_us(received_at) - epoch_us(event_time)) / 1e6)) AS delays
    FROM telemetry
    WHERE agent_ip IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT agent_ip, len(delays) AS n_events, delays[(n_events + 1) // 2] AS median_delay,
    delays[(99 * n_events + 99) // 100] AS p99_delay,
    len([delay FOR delay IN delays IF delay > 600]) AS n_over_limit,
    CASE WHEN median_delay < -30 THEN 'ahead' WHEN median_delay > 30 THEN 'behind' ELSE 'ok' END
        AS clock
FROM hosts
