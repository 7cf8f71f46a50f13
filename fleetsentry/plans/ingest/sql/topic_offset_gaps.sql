SELECT topic, partition_id, lag(msg_offset) OVER by_offset + 1 AS first_missing,
    msg_offset - 1 AS last_missing, msg_offset - lag(msg_offset) OVER by_offset - 1 AS n_missing,
    lag(broker_time) OVER by_offset AS time_before, broker_time AS time_after
FROM topic_messages
WINDOW by_offset AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
QUALIFY n_missing > 0
