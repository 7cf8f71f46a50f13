WITH occurrences AS (
    SELECT doc_id, lower(unnest(regexp_extract_all(message, '[\pL\pN]+'))) AS term FROM syslog_docs
), lengths AS (
    SELECT doc_id, count(*) AS length, count(*) OVER () AS n_docs, avg(count(*)) OVER () AS mean
    FROM occurrences GROUP BY doc_id
), postings AS (
    SELECT term, doc_id, count(*) AS f, count(*) OVER (PARTITION BY term) AS n
    FROM occurrences GROUP BY term, doc_id
), wanted AS (
    SELECT DISTINCT search_id, lower(unnest(regexp_extract_all(query_text, '[\pL\pN]+'))) AS term
    FROM saved_searches
), scores AS (
    SELECT search_id, doc_id, sum(
        ln(1 + (n_docs - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean))
    ) AS score
    FROM wanted JOIN postings USING (term) JOIN lengths USING (doc_id)
    GROUP BY ALL
)
SELECT search_id,
    row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, doc_id)::INT
        AS hit_rank,
    doc_id, score
FROM scores
QUALIFY hit_rank <= 10
