SELECT hostname, concat_ws(' ', os, os_version) AS os_label, arch, agent_ip,
    strftime(registered_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS registered,
    strftime(last_heartbeat AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS last_heartbeat
FROM agents
