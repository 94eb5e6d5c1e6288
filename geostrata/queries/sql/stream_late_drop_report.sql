WITH watermarked AS (
    SELECT *, max(event_ts) FILTER (event_ts <= kafka_timestamp) OVER (
        ORDER BY date_trunc('minute', kafka_timestamp)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    ) - INTERVAL 24 HOURS AS watermark
    FROM accepted
)
SELECT *, epoch_us(watermark - event_ts) / 1e6 AS seconds_late, event_ts::DATE AS fecha
FROM watermarked
WHERE event_ts < watermark
