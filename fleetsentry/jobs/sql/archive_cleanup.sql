WITH dated AS (
    SELECT *, (event_time AT TIME ZONE 'UTC')::DATE AS event_date FROM syslog_docs
), judged AS (
    SELECT *, CASE
        WHEN event_date < max(event_date) OVER () - 4 THEN 'expired'
        WHEN doc_id > min(doc_id) OVER (PARTITION BY event_time, agent_ip, hostname, message)
            THEN 'copy'
        ELSE 'kept'
    END AS fate
    FROM dated
)
SELECT event_date, count(*) AS n_before, count(*) FILTER (fate = 'expired') AS n_expired,
    count(*) FILTER (fate = 'copy') AS n_copies, count(*) FILTER (fate = 'kept') AS n_kept,
    max(doc_id) FILTER (fate = 'kept') AS last_kept_id
FROM judged
GROUP BY event_date
