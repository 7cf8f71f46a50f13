SELECT line_id, agent_ip, collected_at AS event_time, token[1] AS protocol,
    token[5] AS local_address,
    regexp_extract(regexp_extract(line, '(?s)users:\(\((.*)\)\)', 1), '"([^"]*)"', 1) AS process
FROM (SELECT *, regexp_extract_all(line, '[^ \t]+') AS token FROM raw_lines)
WHERE tag = 'ss' AND contains(line, 'LISTEN')
