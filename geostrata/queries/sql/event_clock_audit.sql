WITH parts AS (
    SELECT *, regexp_extract("timestamp",
        '^(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?)(Z|[+-][\d:]+)?$', ['clock', 'zone']) AS part
    FROM bronze_events
),
times AS (
    SELECT *, make_timestamp(epoch_us(try_cast(
        part.clock || if(part.zone = '', 'Z', part.zone) AS TIMESTAMPTZ))) AS sent
    FROM parts
)
SELECT app_version,
    CASE WHEN "timestamp" IS NULL THEN 'missing' WHEN sent IS NULL THEN 'unreadable'
        WHEN part.zone = '' THEN 'none' ELSE part.zone END AS zone,
    count(*) AS n_rows,
    count(*) FILTER (sent IS DISTINCT FROM event_ts) AS mislanded,
    count(*) FILTER (sent > kafka_timestamp) AS ahead
FROM times
GROUP BY ALL
