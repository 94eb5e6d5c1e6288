WITH visits AS (
    SELECT DISTINCT user_id, fecha, id
    FROM events JOIN inside USING (latitude, longitude) WHERE source = 'geofences'
),
recipients AS (
    SELECT rule_id, user_id, min(sent_at)::DATE AS sent_on
    FROM campaign_deliveries JOIN app_users USING (user_id)
    WHERE rule_id IS NOT NULL AND sent_at IS NOT NULL
    GROUP BY ALL
),
user_days AS (
    SELECT user_id, segmento, rango_etario, sent_on,
        count(*) FILTER (sent_on - fecha BETWEEN 1 AND 7) AS earlier,
        count(*) FILTER (fecha - sent_on BETWEEN 1 AND 7) AS later
    FROM (SELECT *, unnest((SELECT list(DISTINCT sent_on) FROM recipients)) AS sent_on
        FROM app_users)
    LEFT JOIN visits USING (user_id)
    GROUP BY ALL
),
compared AS (
    SELECT r.rule_id, own.later, (
        SELECT avg(other.later) FROM user_days AS other
        WHERE other.sent_on = own.sent_on AND other.earlier = own.earlier
            AND other.segmento IS NOT DISTINCT FROM own.segmento
            AND other.rango_etario IS NOT DISTINCT FROM own.rango_etario
            AND other.user_id NOT IN (SELECT user_id FROM recipients WHERE rule_id = r.rule_id)
    ) AS of_controls
    FROM recipients AS r JOIN user_days AS own USING (user_id, sent_on)
)
SELECT rule_id, count(*) AS n_recipients, count(of_controls) AS n_matched,
    avg(later) FILTER (of_controls IS NOT NULL) AS recipient_visits,
    avg(of_controls) AS control_visits,
    recipient_visits / nullif(control_visits, 0) AS uplift_ratio
FROM compared
GROUP BY rule_id
