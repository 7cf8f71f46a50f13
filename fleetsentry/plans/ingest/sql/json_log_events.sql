WITH objects AS (
    SELECT *, if(try(json_type(line)) = 'OBJECT', line, NULL) AS text
    FROM raw_lines WHERE tag = 'agent' AND strlen(line) <= 512000
), entries AS (
    SELECT line_id, unnest(json_keys(text)) AS name, unnest(json_extract(text, '$.*')) AS content,
        generate_subscripts(json_keys(text), 1) AS place
    FROM objects
), records AS (
    SELECT line_id, json_group_object(name, content) AS record
    FROM (SELECT line_id, name, arg_max(content, place) AS content FROM entries GROUP BY ALL)
    GROUP BY line_id
)
SELECT line_id, agent_ip, hostname, file_path, record ->> 'type' AS event_type,
    coalesce(try_cast(record ->> 'timestamp' AS TIMESTAMPTZ), collected_at) AS event_time,
    record ->> 'user' AS user_name, record ->> 'source_ip' AS source_ip,
    record ->> 'command' AS command, record ->> 'remote_address' AS remote_address,
    try_cast((record -> 'pid')::VARCHAR AS BIGINT) AS pid,
    try_cast((record -> 'cpu_p')::VARCHAR AS DOUBLE) AS cpu_p
FROM objects LEFT JOIN records USING (line_id)
WHERE text IS NOT NULL
