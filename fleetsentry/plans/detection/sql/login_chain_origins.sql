WITH RECURSIVE logins AS (
    SELECT event_id, agent_ip, user_name, source_ip, event_time
    FROM telemetry
    WHERE event_type = 'auth_success' AND agent_ip IS NOT NULL AND user_name IS NOT NULL
        AND source_ip IS NOT NULL AND event_time IS NOT NULL
), linked AS (
    SELECT child.*, parent.event_id AS parent_id
    FROM logins child
    LEFT JOIN logins parent
        ON parent.user_name = child.user_name AND parent.agent_ip = child.source_ip
        AND parent.event_time < child.event_time
        AND parent.event_time >= child.event_time - INTERVAL 12 HOURS
    QUALIFY row_number() OVER (
        PARTITION BY child.event_id ORDER BY parent.event_time DESC, parent_id DESC) = 1
), chains AS (
    SELECT event_id, agent_ip, user_name, event_id AS origin_event_id, source_ip AS origin_source,
        0 AS hops
    FROM linked WHERE parent_id IS NULL
    UNION ALL
    SELECT child.event_id, child.agent_ip, child.user_name, origin_event_id, origin_source, hops + 1
    FROM chains JOIN linked child ON child.parent_id = chains.event_id
)
SELECT * FROM chains
