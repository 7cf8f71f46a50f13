WITH parts AS (
    SELECT *, regexp_extract(line, '(?s)^([^ ]+) {1,2}([^ ]+) ([^ ]+) ([^ ]+) (.*)$',
        ['month_name', 'day_number', 'clock', 'host', 'rest']) AS part
    FROM raw_lines
    WHERE tag IN ('syslog', 'auth') AND line IS NOT NULL
), dated AS (
    SELECT *, [
        try_strptime(
            concat_ws(' ', year(collected_at AT TIME ZONE 'UTC') + step,
                part.month_name, part.day_number, part.clock),
            '%Y %b %d %H:%M:%S') AT TIME ZONE 'UTC'
        FOR step IN [-1, 0, 1]] AS candidates
    FROM parts
)
SELECT line_id, agent_ip, tag, part.host <> '' AS parsed,
    list_max([t FOR t IN candidates IF t <= collected_at + INTERVAL 24 HOURS]) AS event_time,
    nullif(part.host, '') AS host, if(parsed, part.rest, line) AS message
FROM dated
