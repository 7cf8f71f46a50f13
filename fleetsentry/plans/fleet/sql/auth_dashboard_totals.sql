WITH activity AS (
    SELECT (event_time AT TIME ZONE 'UTC')::DATE AS event_date, coalesce(os, 'unknown') AS os,
        event_type, source_ip
    FROM telemetry LEFT JOIN agents USING (agent_ip)
    WHERE event_type IN ('auth_failure', 'auth_success', 'sudo_command') AND event_time IS NOT NULL
)
SELECT ['day_os', 'day', 'os', 'total'][grouping(event_date, os) + 1] AS grain, event_date, os,
    count(*) FILTER (event_type = 'auth_failure') AS failures,
    count(*) FILTER (event_type = 'auth_success') AS logins,
    count(*) FILTER (event_type = 'sudo_command') AS sudos,
    count(DISTINCT source_ip) FILTER (event_type = 'auth_failure') AS failing_sources,
    failures / nullif(failures + logins, 0) AS failure_share
FROM activity
GROUP BY CUBE (event_date, os)
HAVING count(*) > 0
