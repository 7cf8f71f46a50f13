WITH samples AS (
    SELECT *, regexp_extract(command, '[^ \t]+') AS program,
        event_time >= time_bucket(INTERVAL 24 HOURS, max(event_time) OVER ()) AS is_new
    FROM telemetry
    WHERE event_type = 'process' AND event_time IS NOT NULL AND cpu_p IS NOT NULL AND program <> ''
), baselines AS (
    SELECT program, count(*) AS n_baseline, avg(cpu_p) AS baseline_mean,
        stddev_samp(cpu_p) AS baseline_sd
    FROM samples WHERE NOT is_new GROUP BY program HAVING n_baseline >= 30
)
SELECT event_id, agent_ip, program, cpu_p, n_baseline, baseline_mean, baseline_sd
FROM samples JOIN baselines USING (program)
WHERE is_new AND cpu_p - baseline_mean - 3 * baseline_sd > 0.000001
