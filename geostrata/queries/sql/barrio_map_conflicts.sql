SELECT silver.feature_no, barrio, hidden.feature_no AS hidden_feature_no,
    hidden.nombre AS hidden_barrio, count(*) AS total_eventos,
    count(DISTINCT user_id) AS usuarios_unicos
FROM silver JOIN inside USING (latitude, longitude)
JOIN barrios AS hidden ON source = 'barrios' AND id = hidden.feature_no
WHERE hidden.feature_no != silver.feature_no
GROUP BY ALL
