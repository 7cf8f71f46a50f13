WITH triggers AS (
    SELECT source_ip, event_time, count(*) OVER (
        PARTITION BY source_ip ORDER BY epoch_us(event_time) RANGE 299999999 PRECEDING) AS pressure
    FROM telemetry
    WHERE event_type = 'auth_failure' AND source_ip IS NOT NULL AND event_time IS NOT NULL
    QUALIFY pressure >= 5
), spaced AS (
    SELECT *, lag(event_time) OVER (PARTITION BY source_ip ORDER BY event_time) AS previous
    FROM triggers
), numbered AS (
    SELECT *, count(*) FILTER (event_time > previous + INTERVAL 300 SECONDS)
        OVER (PARTITION BY source_ip ORDER BY event_time) AS episode
    FROM spaced
)
SELECT source_ip, min(event_time) AS first_trigger, max(event_time) AS last_trigger,
    count(*) AS n_triggers, max(pressure) AS peak_pressure
FROM numbered
GROUP BY source_ip, episode
