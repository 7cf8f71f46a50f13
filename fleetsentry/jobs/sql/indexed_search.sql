WITH docs AS (
    SELECT *, list_transform(regexp_extract_all(message, '[\pL\pN]+'), lambda t: lower(t)) AS held
    FROM syslog_docs
), searches AS (
    SELECT *,
        list_transform(regexp_extract_all(query_text, '[\pL\pN]+'), lambda t: lower(t)) AS wanted
    FROM saved_searches
), hits AS (
    SELECT search_id, max_hits, docs.*
    FROM searches JOIN docs ON len(wanted) > 0 AND list_has_all(held, wanted)
    WHERE (searches.agent_ip IS NULL OR searches.agent_ip = docs.agent_ip)
        AND (start_time IS NULL OR event_time >= start_time)
        AND (end_time IS NULL OR event_time < end_time)
)
SELECT search_id,
    row_number() OVER (PARTITION BY search_id ORDER BY event_time DESC NULLS LAST, doc_id)::INT
        AS hit_rank,
    doc_id, event_time, message, count(*) OVER (PARTITION BY search_id) AS total_hits
FROM hits
QUALIFY hit_rank <= coalesce(max_hits, 10)
