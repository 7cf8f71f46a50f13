WITH hourly AS (
    SELECT agent_ip, time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, count(*) AS n_docs
    FROM syslog_docs
    WHERE agent_ip IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT judged.*, coalesce(sum(earlier.n_docs), 0)::BIGINT AS prior_docs
FROM hourly judged
LEFT JOIN hourly earlier ON earlier.agent_ip = judged.agent_ip
    AND earlier.hour_start < judged.hour_start
    AND earlier.hour_start >= judged.hour_start - INTERVAL 24 HOURS
WHERE judged.hour_start >= (SELECT min(hour_start) FROM hourly) + INTERVAL 24 HOURS
GROUP BY judged.agent_ip, judged.hour_start, judged.n_docs
HAVING judged.n_docs >= 20 AND 24 * judged.n_docs > 5 * prior_docs
