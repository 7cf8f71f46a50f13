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
), timed AS (
    SELECT *, try_cast(record ->> 'timestamp' AS TIMESTAMPTZ) AS reported_time,
        CASE json_type(record -> '@timestamp')
            WHEN 'VARCHAR' THEN try_cast(record ->> '@timestamp' AS TIMESTAMPTZ)
            ELSE make_timestamptz(
                (try_cast(record ->> '@timestamp' AS DECIMAL(28, 6)) * 1000000)::BIGINT)
        END AS shipped_time
    FROM records
)
SELECT record ->> 'agent_ip' AS agent_ip, regexp_replace(name, '^cpu[0-9]+\.(.)', '\1') AS metric,
    try_cast(regexp_extract(name, '^cpu([0-9]+)\..', 1) AS INT) AS core,
    time_bucket(INTERVAL 5 MINUTES, shipped_time) AS window_start, count(*) AS n_readings,
    min(content::DOUBLE) AS min_reading, avg(content::DOUBLE) AS mean_reading,
    max(content::DOUBLE) AS max_reading
FROM timed JOIN last_entries USING (text)
WHERE (record ->> 'type') IS NULL AND name <> '@timestamp'
    AND json_type(content) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND agent_ip IS NOT NULL AND shipped_time IS NOT NULL
GROUP BY ALL
