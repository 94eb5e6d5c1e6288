SELECT * EXCLUDE (kafka_partition, kafka_offset),
    year(event_ts)::INT AS year, month(event_ts)::INT AS month,
    day(event_ts)::INT AS day, hour(event_ts)::INT AS hour
FROM decoded
