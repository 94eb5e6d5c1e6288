WITH revised AS (
    SELECT DISTINCT ON (latitude, longitude) latitude, longitude,
        nombre AS new_barrio, comuna AS new_comuna
    FROM inside JOIN file_features ON source = file_name AND id = feature_no
    WHERE file_name = 'barrios_revised.geojson'
    ORDER BY feature_no
)
SELECT event_id, fecha, barrio AS old_barrio, comuna AS old_comuna, new_barrio, new_comuna
FROM silver LEFT JOIN revised USING (latitude, longitude)
WHERE (barrio IS DISTINCT FROM new_barrio OR comuna IS DISTINCT FROM new_comuna)
    AND EXISTS (FROM collections WHERE file_name = 'barrios_revised.geojson' AND features NOT NULL)
