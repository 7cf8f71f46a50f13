WITH verdicts AS (
    SELECT source_ip, arg_max(hostile, (reviewed_at, verdict_id)) AS hostile
    FROM source_verdicts GROUP BY source_ip
), windows AS (
    SELECT source_ip, count(*) FILTER (event_type = 'auth_failure') AS failures
    FROM telemetry
    WHERE event_type IN ('auth_failure', 'auth_success') AND event_time IS NOT NULL
    GROUP BY source_ip, time_bucket(INTERVAL 5 MINUTES, event_time)
), trials AS (
    SELECT *, unnest([2, 3, 4, 5, 7, 10, 15, 20]) AS min_failures
    FROM windows LEFT JOIN verdicts USING (source_ip)
)
SELECT min_failures, count(*) FILTER (failures >= min_failures) AS n_alerts,
    count(DISTINCT source_ip) FILTER (failures >= min_failures AND hostile) AS hostile_flagged,
    count(DISTINCT source_ip) FILTER (failures >= min_failures AND NOT hostile) AS benign_flagged,
    hostile_flagged / nullif(hostile_flagged + benign_flagged, 0) AS "precision",
    hostile_flagged / nullif(count(DISTINCT source_ip) FILTER (hostile), 0) AS recall
FROM trials
GROUP BY min_failures
