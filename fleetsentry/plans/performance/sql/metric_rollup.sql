WITH core_samples AS (
    SELECT agent_ip, event_time, unnest(cores, recursive := true) FROM cpu_samples
), readings AS (
    SELECT agent_ip, event_time, metric, NULL::INT AS core, reading
    FROM cpu_samples UNPIVOT (reading FOR metric IN (cpu_p, user_p, system_p))
    UNION ALL
    SELECT agent_ip, event_time, metric, core, reading
    FROM core_samples UNPIVOT (reading FOR metric IN (p_cpu, p_user, p_system))
    WHERE core IS NOT NULL
), rollups AS (
    SELECT agent_ip, metric, core, time_bucket(INTERVAL 5 MINUTES, event_time) AS window_start,
        count(*) AS n_readings, min(reading) AS min_reading, avg(reading) AS mean_reading,
        max(reading) AS max_reading
    FROM readings
    WHERE agent_ip IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM rollups
