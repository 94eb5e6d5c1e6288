SELECT row_number() OVER (ORDER BY event_ts DESC NULLS LAST, event_id DESC NULLS LAST,
        user_id DESC NULLS LAST, "timestamp" DESC NULLS LAST)::INT AS place,
    event_id, user_id, "timestamp", event_ts, count(*) OVER () AS bronze_rows
FROM bronze_events
QUALIFY place <= 20
