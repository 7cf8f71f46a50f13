WITH occurrences AS (
    SELECT doc_id, lower(unnest(regexp_extract_all(message, '[\pL\pN]+'))) AS term FROM syslog_docs
)
SELECT term, count(DISTINCT doc_id) AS n_docs, count(*) AS n_occurrences,
    min(doc_id) AS first_doc_id, max(doc_id) AS last_doc_id
FROM occurrences
GROUP BY term
