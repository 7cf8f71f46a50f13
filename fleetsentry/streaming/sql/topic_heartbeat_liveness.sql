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
), wrappers AS (
    SELECT *, CASE
        WHEN (record ->> 'type') = 'heartbeat' THEN 'none'
        WHEN (record ->> 'type') IS NOT NULL THEN NULL
        WHEN json_type(record -> 'log') = 'VARCHAR' THEN 'log'
        WHEN json_type(record -> 'exec') = 'VARCHAR' THEN 'exec'
    END AS wrapper
    FROM records
), unwrapped AS (
    SELECT *, if(wrapper <> 'none', try_cast(record ->> wrapper AS JSON), NULL) AS beat
        FROM wrappers
), heard AS (
    SELECT coalesce(record ->> 'agent_ip', beat ->> 'agent_ip') AS agent_ip, count(*) AS n,
        max(broker_time) AS topic_heartbeat
    FROM unwrapped
    WHERE wrapper = 'none' OR (beat ->> 'type') = 'heartbeat'
        OR list_sort(list_distinct(json_keys(beat))) = ['agent_ip', 'hostname', 'timestamp']
    GROUP BY ALL
), updated AS (
    SELECT agent_ip, hostname, coalesce(n, 0) AS n_heartbeats, topic_heartbeat,
        greatest(last_heartbeat, topic_heartbeat) AS last_heartbeat
    FROM agents LEFT JOIN heard USING (agent_ip)
    WHERE agent_ip IS NOT NULL
)
SELECT *,
    if(last_heartbeat + INTERVAL 30 SECONDS >= (SELECT max(broker_time) FROM topic_messages),
        'online', 'offline') AS status
FROM updated
