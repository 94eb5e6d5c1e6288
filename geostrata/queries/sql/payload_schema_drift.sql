SELECT field.key AS field_name,
    CASE WHEN field.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        WHEN field.type = 'VARCHAR' THEN 'string'
        ELSE lower(field.type) END AS json_type,
    count(*) AS records, min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen,
    field.key IN ('event_id', 'user_id', 'timestamp', 'latitude', 'longitude', 'device_type',
        'app_version') AS declared
FROM messages, json_each(doc) AS field
GROUP BY ALL
