WITH series AS (
    SELECT agent_ip, metric, event_time, max(reading) AS reading
    FROM cpu_samples UNPIVOT (reading FOR metric IN (cpu_p, user_p, system_p))
    WHERE agent_ip IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT rule_id, agent_ip, event_time, coalesce(hold_seconds, 0) AS hold_seconds, CASE comparator
        WHEN '>' THEN reading > threshold WHEN '>=' THEN reading >= threshold
        WHEN '<' THEN reading < threshold WHEN '<=' THEN reading <= threshold
    END AS breached
    FROM series JOIN alert_rules USING (metric)
), breaching AS (
    SELECT *, lead(event_time) OVER by_time AS next_time,
        lag(breached) OVER by_time
            AND event_time <= lag(event_time) OVER by_time + INTERVAL 30 SECONDS AS continues
    FROM judged
    WINDOW by_time AS (PARTITION BY rule_id, agent_ip ORDER BY event_time)
    QUALIFY breached
), breaches AS (
    SELECT *, max(if(continues, NULL, event_time))
        OVER (PARTITION BY rule_id, agent_ip ORDER BY event_time) AS started_at
    FROM breaching
)
SELECT rule_id, agent_ip, started_at,
    min(event_time) FILTER (event_time >= started_at + to_seconds(hold_seconds)) AS fired_at,
    max(event_time) AS last_at,
    if(max(next_time) > last_at AND max(next_time) <= last_at + INTERVAL 30 SECONDS,
        max(next_time), NULL) AS resolved_at,
    count(*) AS n_samples
FROM breaches
GROUP BY rule_id, agent_ip, started_at
HAVING fired_at IS NOT NULL
