SELECT line_id, agent_ip, collected_at AS event_time, token[1] AS filesystem,
    token[2] AS disk_size, token[3] AS disk_used, token[4] AS disk_available,
    try_cast(regexp_extract(regexp_replace(token[5], '%', ''), '^[0-9]+$') AS INT) AS use_percent,
    token[6] AS mount
FROM (SELECT *, regexp_extract_all(line, '[^ \t]+') AS token FROM raw_lines)
WHERE tag = 'df' AND starts_with(line, '/dev')
