WITH calls AS (
    SELECT *, [hostname, os, os_version, arch] IS DISTINCT FROM
        lag([hostname, os, os_version, arch]) OVER (PARTITION BY agent_ip ORDER BY received_at, seq)
        AS differs
    FROM agent_calls
    WHERE kind = 'register' AND agent_ip IS NOT NULL
), numbered AS (
    SELECT *,
        count_if(differs) OVER (PARTITION BY agent_ip ORDER BY received_at, seq)::INT AS revision
    FROM calls
)
SELECT agent_ip, revision, hostname, os, os_version, arch, min(received_at) AS valid_from,
    lead(min(received_at)) OVER (PARTITION BY agent_ip ORDER BY revision) AS valid_to,
    count(*) AS n_calls
FROM numbered
GROUP BY agent_ip, revision, hostname, os, os_version, arch
