SELECT array_to_string([
        if(regexp_matches(token, '[0-9]'), '<*>', token)
        FOR token IN regexp_extract_all(message, '[^ \t]+')], ' ') AS log_pattern,
    count(*) AS n_docs, count(DISTINCT agent_ip) AS n_hosts, min(event_time) AS first_seen,
    max(event_time) AS last_seen, min(doc_id) AS example_doc_id
FROM syslog_docs
WHERE log_pattern <> ''
GROUP BY log_pattern
