WITH pairs AS (
    SELECT event_id, alert.agent_ip, doc_id, message,
        epoch_us(doc.event_time) - epoch_us(alert.event_time) AS micros
    FROM (SELECT * FROM telemetry WHERE event_type = 'process' AND cpu_p > 50) alert
    LEFT JOIN syslog_docs doc ON doc.agent_ip = alert.agent_ip
        AND doc.event_time >= alert.event_time - INTERVAL 300 SECONDS
        AND doc.event_time <= alert.event_time + INTERVAL 300 SECONDS
)
SELECT event_id,
    count(doc_id) OVER (PARTITION BY event_id ORDER BY abs(micros), doc_id)::INT AS nearness,
    agent_ip, doc_id, floor(micros / 1e6)::BIGINT AS offset_seconds, message
FROM pairs
QUALIFY nearness <= 5
