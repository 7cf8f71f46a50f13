WITH calls AS (
    SELECT agent_ip, received_at FROM agent_calls WHERE agent_ip IS NOT NULL
), ticks AS (
    SELECT to_timestamp(10 * unnest(generate_series(
        ceil(epoch(min(received_at)) / 10)::BIGINT, floor(epoch(max(received_at)) / 10)::BIGINT
    ))) AS tick
    FROM calls
)
SELECT tick,
    count(DISTINCT agent_ip) FILTER (received_at >= tick - INTERVAL 30 SECONDS) AS n_online,
    count(DISTINCT agent_ip) - n_online AS n_offline
FROM ticks JOIN calls ON received_at <= tick
GROUP BY tick
