SELECT *, count(*) OVER (PARTITION BY audience) AS audience_size
FROM (
    SELECT segmento AS audience, user_id FROM app_users WHERE segmento = 'Premium'
    UNION ALL SELECT rango_etario, user_id FROM app_users WHERE rango_etario = 'Joven'
)
