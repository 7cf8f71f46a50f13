WITH RECURSIVE attacks AS (
    SELECT source_ip, agent_ip, user_name, time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start,
        count(*) AS failures
    FROM telemetry
    WHERE event_type = 'auth_failure' AND agent_ip IS NOT NULL AND user_name IS NOT NULL
        AND source_ip IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), links AS (
    SELECT DISTINCT a.source_ip, b.source_ip AS other
    FROM attacks a JOIN attacks b USING (agent_ip, user_name, hour_start)
), reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.source_ip, links.other FROM reached JOIN links ON reached.other = links.source_ip
), members AS (
    SELECT source_ip, min(other) AS campaign FROM reached GROUP BY ALL
)
SELECT source_ip, campaign, count(*) OVER (PARTITION BY campaign) AS n_sources,
    sum(failures) OVER (PARTITION BY campaign)::BIGINT AS campaign_failures
FROM members
JOIN (SELECT source_ip, sum(failures) AS failures FROM attacks GROUP BY ALL) USING (source_ip)
