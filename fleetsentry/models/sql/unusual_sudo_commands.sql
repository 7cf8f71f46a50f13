WITH calls AS (
    SELECT command, event_time >= time_bucket(INTERVAL 24 HOURS, max(event_time) OVER ()) AS is_new
    FROM telemetry
    WHERE event_type = 'sudo_command' AND event_time IS NOT NULL AND length(command) >= 2
), commands AS (
    SELECT row_number() OVER (ORDER BY command, is_new) AS id, command, is_new,
        count(*) AS n_events,
        string_split(command, '') AS letters
    FROM calls GROUP BY command, is_new
), pairs AS (
    SELECT id, is_new, unnest(letters[:-2]) AS a, unnest(letters[2:]) AS b FROM commands
), alphabet AS (
    SELECT count(DISTINCT letter) + 1 AS size
    FROM (SELECT unnest(letters) AS letter FROM commands WHERE NOT is_new)
), scores AS (
    SELECT id, avg(-log2(
        (coalesce(n_pair, 0) + 1) / (coalesce(n_first, 0) + (SELECT size FROM alphabet))
    )) AS surprise
    FROM pairs
    LEFT JOIN (SELECT a, b, count(*) AS n_pair FROM pairs WHERE NOT is_new GROUP BY ALL)
        USING (a, b)
    LEFT JOIN (SELECT a, count(*) AS n_first FROM pairs WHERE NOT is_new GROUP BY ALL) USING (a)
    WHERE is_new
    GROUP BY id
)
SELECT command, n_events, command IN (SELECT command FROM commands WHERE NOT is_new) AS seen_before,
    surprise
FROM commands JOIN scores USING (id)
