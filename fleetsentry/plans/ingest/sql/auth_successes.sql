SELECT line_id, agent_ip, collected_at AS event_time,
    nullif(regexp_extract(line, 'for ([^ ]*)', 1), '') AS user_name,
    nullif(regexp_extract(line, 'from ([^ ]*)', 1), '') AS source_ip
FROM raw_lines
WHERE tag = 'auth' AND contains(line, 'Accepted password') AND NOT contains(line, 'Failed password')
