WITH placed AS (
    SELECT agent_ip, cpu_p,
        time_bucket(INTERVAL 1 MINUTE, event_time) - to_minutes(unnest(range(5))) AS window_start
    FROM cpu_samples
    WHERE agent_ip IS NOT NULL AND event_time IS NOT NULL AND cpu_p IS NOT NULL
)
SELECT agent_ip, window_start, count(*) AS n_samples, avg(cpu_p) AS mean_cpu, max(cpu_p) AS max_cpu
FROM placed
GROUP BY ALL
