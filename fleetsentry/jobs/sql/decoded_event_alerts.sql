WITH texts AS (
    SELECT DISTINCT *, try(decode(payload)) AS text FROM topic_messages
), entries AS (
    SELECT text, unnest(json_keys(text)) AS name, unnest(json_extract(text, '$.*')) AS content,
        generate_subscripts(json_keys(text), 1) AS place
    FROM (SELECT DISTINCT if(try(json_type(text)) = 'OBJECT', text, NULL) AS text FROM texts)
), last_entries AS (
    SELECT text, name, arg_max(content, place) AS content FROM entries GROUP BY ALL
), records AS (
    SELECT texts.*,
        coalesce(record, if(try(json_type(text)) = 'OBJECT', '{}'::JSON, NULL)) AS record
    FROM texts
    LEFT JOIN (
        SELECT text, json_group_object(name, content) AS record FROM last_entries GROUP BY text
    ) USING (text)
), timed AS (
    SELECT *, try_cast(record ->> 'timestamp' AS TIMESTAMPTZ) AS reported_time,
        CASE json_type(record -> '@timestamp')
            WHEN 'VARCHAR' THEN try_cast(record ->> '@timestamp' AS TIMESTAMPTZ)
            ELSE make_timestamptz(
                (try_cast(record ->> '@timestamp' AS DECIMAL(28, 6)) * 1000000)::BIGINT)
        END AS shipped_time
    FROM records
), decoded AS (
    SELECT record ->> 'type' AS event_type, coalesce(reported_time, shipped_time) AS event_time,
        record ->> 'agent_ip' AS agent_ip, record ->> 'user' AS user_name, record,
        concat_ws('-', topic, partition_id, msg_offset) AS doc_id
    FROM timed
)
SELECT 'PRIV_ESCALATION' AS alert_type, sudo.event_time, agent_ip,
    login.record ->> 'source_ip' AS source_ip, sudo.record ->> 'command' AS detail,
    NULL::BIGINT AS failures, sudo.doc_id, login.doc_id AS login_doc_id
FROM decoded login JOIN decoded sudo USING (agent_ip, user_name)
WHERE login.event_type = 'auth_success' AND sudo.event_type = 'sudo_command'
    AND sudo.event_time > login.event_time
    AND sudo.event_time < login.event_time + INTERVAL 120 SECONDS
UNION ALL
SELECT 'BRUTE_FORCE', time_bucket(INTERVAL 5 MINUTES, event_time) AS window_start, NULL,
    record ->> 'source_ip' AS source_ip, NULL, count(*), NULL, NULL
FROM decoded
WHERE event_type = 'auth_failure' AND event_time IS NOT NULL
GROUP BY source_ip, window_start
HAVING count(*) >= 5
UNION ALL
SELECT 'SUSPICIOUS_PORT', event_time, agent_ip, NULL, record ->> 'remote_address', NULL, doc_id, NULL
FROM decoded
WHERE event_type = 'network_connection'
    AND regexp_matches(record ->> 'remote_address', ':(22|23|445|1433|3306|3389|5432|5900)$')
UNION ALL
SELECT 'HIGH_CPU', event_time, agent_ip, NULL, record ->> 'command', NULL, doc_id, NULL
FROM decoded
WHERE event_type = 'process' AND try_cast((record -> 'cpu_p')::VARCHAR AS DOUBLE) > 50
