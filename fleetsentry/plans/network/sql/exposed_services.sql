WITH latest AS (
    SELECT * FROM telemetry
    WHERE event_type = 'listening_port' AND agent_ip IS NOT NULL
    QUALIFY event_time = max(event_time) OVER (PARTITION BY agent_ip)
)
SELECT try_cast(regexp_extract(local_address, ':([0-9]{1,5})$', 1) AS INT) AS port,
    count(DISTINCT agent_ip) AS n_hosts,
    coalesce(list_sort(list(DISTINCT process) FILTER (process <> '')), []) AS processes,
    port IN (22, 23, 445, 1433, 3306, 3389, 5432, 5900) AS watched
FROM latest
WHERE port IS NOT NULL AND NOT regexp_matches(local_address, '^(127\.|\[::1\]:[0-9]+$)')
GROUP BY port
