WITH series AS (
    SELECT agent_ip, event_time, max(cpu_p) AS cpu_p
    FROM cpu_samples
    WHERE agent_ip IS NOT NULL AND event_time IS NOT NULL AND cpu_p IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT *, (count(*) OVER history)::INT AS n_history, avg(cpu_p) OVER history AS history_mean,
        stddev_samp(cpu_p) OVER history AS history_sd
    FROM series
    WINDOW history AS (
        PARTITION BY agent_ip ORDER BY event_time ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT * FROM judged
WHERE n_history >= 5 AND cpu_p - history_mean - 3 * history_sd > 0.000001
