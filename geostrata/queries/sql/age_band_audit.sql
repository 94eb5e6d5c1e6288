SELECT user_id, edad, rango_etario AS stored_band,
    CASE WHEN edad > 55 THEN 'Senior' WHEN edad > 30 THEN 'Adulto' WHEN edad <= 30 THEN 'Joven' END
        AS derived_band,
    stored_band IS DISTINCT FROM derived_band AS differs
FROM app_users
