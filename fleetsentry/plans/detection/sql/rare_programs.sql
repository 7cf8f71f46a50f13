SELECT regexp_extract(command, '[^ \t]+') AS program, list_sort(list(DISTINCT agent_ip)) AS hosts,
    count(*) AS n_events, min(event_time) AS first_seen, max(event_time) AS last_seen,
    bool_or(event_type = 'sudo_command') AS via_sudo
FROM telemetry
WHERE event_type IN ('process', 'sudo_command') AND agent_ip IS NOT NULL AND program <> ''
GROUP BY program
HAVING len(hosts) <= 2
