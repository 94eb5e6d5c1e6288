SELECT 'read' AS stage, count(*) AS n FROM checked
UNION ALL SELECT 'valid', count(*) FROM checked WHERE route != 'rejected_schema'
UNION ALL SELECT 'invalid', count(*) FROM checked WHERE route = 'rejected_schema'
UNION ALL SELECT 'geo_valid', count(*) FROM accepted
UNION ALL SELECT 'geo_invalid', count(*) FROM checked WHERE route = 'rejected_geo'
UNION ALL SELECT 'deduped', count(*) FROM events
UNION ALL SELECT 'duplicates', count(*) - count(DISTINCT event_id) FROM accepted
UNION ALL SELECT 'no_user', count(*) FROM silver WHERE nombre IS NULL
UNION ALL SELECT 'no_barrio', count(*) FROM silver WHERE barrio IS NULL
