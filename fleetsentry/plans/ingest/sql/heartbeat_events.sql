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
), wrappers AS (
    SELECT *, CASE
        WHEN (record ->> 'type') = 'heartbeat' THEN 'none'
        WHEN (record ->> 'type') IS NOT NULL THEN NULL
        WHEN json_type(record -> 'log') = 'VARCHAR' THEN 'log'
        WHEN json_type(record -> 'exec') = 'VARCHAR' THEN 'exec'
    END AS wrapper
    FROM timed
), unwrapped AS (
    SELECT *, if(wrapper <> 'none', try_cast(record ->> wrapper AS JSON), NULL) AS beat
        FROM wrappers
)
SELECT topic, partition_id, msg_offset, wrapper,
    coalesce(record ->> 'agent_ip', beat ->> 'agent_ip') AS agent_ip,
    coalesce(record ->> 'hostname', beat ->> 'hostname') AS hostname,
    coalesce(shipped_time, try_cast(coalesce(beat, record) ->> 'timestamp' AS TIMESTAMPTZ))
        AS event_time,
    try_cast(coalesce(beat, record) ->> 'timestamp' AS TIMESTAMPTZ) AS reported_time
FROM unwrapped
WHERE wrapper = 'none' OR (beat ->> 'type') = 'heartbeat'
    OR list_sort(list_distinct(json_keys(beat))) = ['agent_ip', 'hostname', 'timestamp']
