SELECT line_id, agent_ip, collected_at AS event_time,
    nullif(split_part(ltrim(substr(line, instr(line, 'sudo:') + 5), ' '), ' ', 1), '') AS user_name,
    substr(line, instr(line, 'COMMAND=') + 8) AS command
FROM raw_lines
WHERE tag = 'auth' AND contains(line, 'sudo:') AND contains(line, 'COMMAND=')
    AND NOT regexp_matches(line, '(Failed|Accepted) password')
