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
SELECT topic, partition_id, msg_offset, record ->> 'type' AS event_type,
    coalesce(reported_time, shipped_time) AS event_time, record ->> 'agent_ip' AS agent_ip,
    record ->> 'user' AS user_name, record ->> 'source_ip' AS source_ip,
    record ->> 'command' AS command, record ->> 'remote_address' AS remote_address,
    record ->> 'local_address' AS local_address,
    try_cast((record -> 'cpu_p')::VARCHAR AS DOUBLE) AS cpu_p,
    try_cast((record -> 'mem_p')::VARCHAR AS DOUBLE) AS mem_p
FROM timed
WHERE json_type(record -> 'type') = 'VARCHAR'
