WITH samples AS (
    SELECT agent_ip, pid, event_time, max(cpu_p) AS cpu_p, min(command) AS command
    FROM telemetry
    WHERE event_type = 'process' AND agent_ip IS NOT NULL AND pid IS NOT NULL
        AND event_time IS NOT NULL AND cpu_p IS NOT NULL
    GROUP BY ALL
), high AS (
    SELECT *, lag(cpu_p) OVER by_time > 50
        AND event_time <= lag(event_time) OVER by_time + INTERVAL 15 SECONDS AS continues
    FROM samples
    WINDOW by_time AS (PARTITION BY agent_ip, pid ORDER BY event_time)
    QUALIFY cpu_p > 50
), episodes AS (
    SELECT *, max(if(continues, NULL, event_time))
        OVER (PARTITION BY agent_ip, pid ORDER BY event_time) AS first_time
    FROM high
)
SELECT agent_ip, pid, first_time, max(event_time) AS last_time, count(*) AS n_samples,
    max(cpu_p) AS peak_cpu, min(command) AS command
FROM episodes
GROUP BY ALL
HAVING n_samples >= 3
