WITH starts AS (
    SELECT topic, partition_id, min(msg_offset) AS start_offset
    FROM topic_messages
    WHERE broker_time
        >= (SELECT time_bucket(INTERVAL 24 HOURS, max(broker_time)) FROM topic_messages)
    GROUP BY ALL
)
SELECT topic, partition_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) AS n_messages, sum(coalesce(octet_length(payload), 0))::BIGINT AS n_bytes
FROM (SELECT DISTINCT * FROM topic_messages) JOIN starts USING (topic, partition_id)
WHERE msg_offset >= start_offset
GROUP BY ALL
