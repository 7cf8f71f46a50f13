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
)
SELECT time_bucket(INTERVAL 1 HOUR, timed.broker_time) AS hour_start,
    CASE
        WHEN coalesce(octet_length(timed.payload), 0) = 0 THEN 'empty'
        WHEN text IS NULL THEN 'bad_utf8'
        WHEN record IS NULL THEN 'not_object'
        WHEN (record ->> 'type') IS NULL THEN 'untyped'
        WHEN (record ->> 'type') NOT IN (
            'process', 'network_connection', 'listening_port', 'auth_failure', 'auth_success',
            'sudo_command', 'disk_usage', 'memory_detail', 'heartbeat') THEN 'unknown_type'
        WHEN json_type(record -> 'agent_ip') IS DISTINCT FROM 'VARCHAR'
            OR (record ->> 'agent_ip') = '' THEN 'no_host'
        WHEN reported_time IS NULL AND shipped_time IS NULL THEN 'no_time'
        ELSE 'ok'
    END AS status,
    count(*) AS n_rows, count(DISTINCT (topic, partition_id, msg_offset)) AS n_messages,
    sum(coalesce(octet_length(timed.payload), 0))::BIGINT AS n_bytes
FROM timed JOIN topic_messages USING (topic, partition_id, msg_offset)
GROUP BY ALL
