WITH amounts AS (
    SELECT agent_ip, collected_at AS event_time, token[1] AS label,
        try_cast(regexp_extract(token[2], '^[0-9]+$') AS BIGINT) AS amount
    FROM (SELECT *, regexp_extract_all(line, '[^ \t]+') AS token FROM raw_lines)
    WHERE tag = 'meminfo' AND line <> '' AND agent_ip IS NOT NULL AND collected_at IS NOT NULL
)
SELECT agent_ip, event_time,
    max(amount) FILTER (label = 'MemTotal:') AS mem_total_kb,
    max(amount) FILTER (label = 'MemFree:') AS mem_free_kb,
    max(amount) FILTER (label = 'MemAvailable:') AS mem_available_kb,
    mem_total_kb - mem_available_kb AS mem_used_kb,
    try_cast(mem_used_kb::HUGEINT * 100 // nullif(mem_total_kb, 0) AS BIGINT) AS mem_used_percent
FROM amounts
GROUP BY agent_ip, event_time
