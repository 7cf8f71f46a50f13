WITH failures AS (
    SELECT *, regexp_extract(line, '(?s)for (.*)', 1) AS after_for
    FROM raw_lines WHERE tag = 'auth' AND contains(line, 'Failed password')
)
SELECT line_id, agent_ip, collected_at AS event_time,
    nullif(split_part(regexp_replace(after_for, '^invalid user ', ''), ' ', 1), '') AS user_name,
    starts_with(after_for, 'invalid user ') AS invalid_user,
    nullif(regexp_extract(line, 'from ([^ ]*)', 1), '') AS source_ip,
    try_cast(regexp_extract(line, 'port ([0-9]+)', 1) AS INT) AS source_port
FROM failures
