SELECT *, EXISTS (
    FROM located
    WHERE located.fecha IS NOT DISTINCT FROM barrio_days.fecha AND kafka_timestamp >= '2026-01-04'
) AS refreshed
FROM barrio_days
