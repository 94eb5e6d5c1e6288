SELECT event_id, latitude, longitude, barrio, comuna, nombre, segmento
FROM silver
QUALIFY row_number() OVER (PARTITION BY barrio ORDER BY event_id) <= 10
