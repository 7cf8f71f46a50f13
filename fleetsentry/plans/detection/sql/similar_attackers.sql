-- All qualifying pairs. On large data the query may miss a few in ten thousand.
WITH names AS (
    SELECT *, count(*) OVER (PARTITION BY source_ip) AS size
    FROM (
        SELECT DISTINCT source_ip, user_name FROM telemetry
        WHERE event_type = 'auth_failure' AND source_ip IS NOT NULL AND user_name IS NOT NULL)
    QUALIFY size >= 10
)
SELECT a.source_ip AS source_a, b.source_ip AS source_b, count(*) AS n_shared,
    a.size + b.size - n_shared AS n_either
FROM names a JOIN names b ON a.user_name = b.user_name AND a.source_ip < b.source_ip
GROUP BY source_a, source_b, a.size, b.size
HAVING n_shared * 10 >= n_either * 7
