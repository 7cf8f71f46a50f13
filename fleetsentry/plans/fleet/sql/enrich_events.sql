SELECT event_id, event_type, event_time, agent_ip, agents.agent_ip IS NOT NULL AS registered,
    agents.hostname AS registry_hostname, os, os_version, arch, registered_at
FROM telemetry LEFT JOIN agents USING (agent_ip)
