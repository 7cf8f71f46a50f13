SELECT line_id, agent_ip, collected_at AS event_time, token[1] AS user_name,
    try_cast(regexp_extract(token[2], '^[0-9]+$') AS BIGINT) AS pid,
    try_cast(regexp_extract(token[3], '^[0-9]+\.?[0-9]*$') AS DOUBLE) AS cpu_p,
    try_cast(regexp_extract(token[4], '^[0-9]+\.?[0-9]*$') AS DOUBLE) AS mem_p,
    coalesce(array_to_string(token[11:], ' '), '') AS command
FROM (SELECT *, regexp_extract_all(line, '[^ \t]+') AS token FROM raw_lines)
WHERE tag = 'ps' AND token[2] <> 'PID'
