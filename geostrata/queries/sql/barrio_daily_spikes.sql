WITH span AS (
    SELECT unnest(generate_series(
        min(kafka_timestamp)::DATE, max(kafka_timestamp)::DATE, INTERVAL 1 DAY))::DATE AS fecha
    FROM bronze_events
),
daily AS (
    SELECT barrio, fecha, count(event_id) AS n
    FROM (SELECT DISTINCT barrio FROM located WHERE event_ts IS NOT NULL)
    CROSS JOIN span LEFT JOIN located USING (barrio, fecha)
    GROUP BY ALL
)
SELECT today.barrio, today.fecha, today.n AS total_eventos,
    avg(past.n) AS baseline_mean, stddev_samp(past.n) AS baseline_sd,
    CASE WHEN min(past.n) < max(past.n) THEN (today.n - baseline_mean) / baseline_sd END AS z_score
FROM daily AS today JOIN daily AS past
    ON past.barrio = today.barrio AND past.fecha BETWEEN today.fecha - 14 AND today.fecha - 1
GROUP BY today.barrio, today.fecha, today.n
HAVING count(*) = 14
