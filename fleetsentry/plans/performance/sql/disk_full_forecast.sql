WITH points AS (
    SELECT agent_ip, mount, epoch(event_time) AS seconds, max(use_percent) AS used
    FROM telemetry
    WHERE event_type = 'disk_usage' AND agent_ip IS NOT NULL AND mount IS NOT NULL
        AND event_time IS NOT NULL AND use_percent IS NOT NULL
    GROUP BY ALL
), lines AS (
    SELECT agent_ip, mount, count(*) AS n_points, regr_slope(used, age) AS slope,
        regr_intercept(used, age) AS fitted_percent
    FROM (
        SELECT *, (seconds - max(seconds) OVER (PARTITION BY agent_ip, mount)) / 86400 AS age
        FROM points)
    GROUP BY ALL
    HAVING n_points >= 5 AND min(age) <= -1
)
SELECT agent_ip, mount, n_points, if(abs(slope) < 0.000001, 0, slope) AS growth_per_day,
    fitted_percent,
    CASE WHEN slope < 0.01 THEN NULL WHEN fitted_percent >= 99.999 THEN 0
        ELSE (100 - fitted_percent) / slope END AS days_to_full
FROM lines
