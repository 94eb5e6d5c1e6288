SELECT kafka_partition, count(*) AS records,
    min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
    coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets, count(*) FILTER (step > 1) AS gaps,
    count(*) FILTER (bytes = 0) AS empty_values, sum(bytes)::BIGINT AS payload_bytes,
    min(kafka_timestamp) AS first_arrival, max(kafka_timestamp) AS last_arrival
FROM (
    SELECT *, coalesce(octet_length(value), 0) AS bytes,
        kafka_offset - lag(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset)
            AS step
    FROM topic_records
)
GROUP BY ALL
