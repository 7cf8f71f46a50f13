WITH contacts AS (
    SELECT agent_ip, time_bucket(INTERVAL 5 MINUTES, event_time) AS window_start,
        unnest(regexp_extract(remote_address, '(?s)^(.+):([0-9]+)$', ['host', 'port']))
    FROM telemetry
    WHERE event_type = 'network_connection' AND agent_ip IS NOT NULL AND event_time IS NOT NULL
), sweeps AS (
    SELECT agent_ip, window_start, 'HOST_SWEEP' AS sweep_type, port AS target,
        count(DISTINCT host) AS n_distinct
    FROM contacts GROUP BY ALL
    UNION ALL
    SELECT agent_ip, window_start, 'PORT_SWEEP', host, count(DISTINCT port)
        FROM contacts GROUP BY ALL
)
SELECT * FROM sweeps WHERE n_distinct >= 20
