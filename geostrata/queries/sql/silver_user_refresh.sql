SELECT event_id, user_id, fecha, barrio, latest.segmento, latest.rango_etario
FROM silver JOIN latest_exported AS latest USING (user_id)
WHERE latest.segmento IS DISTINCT FROM silver.segmento
    OR latest.rango_etario IS DISTINCT FROM silver.rango_etario
