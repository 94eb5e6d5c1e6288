SELECT kafka_timestamp::DATE AS arrival_date,
    count(*) FILTER (in_topic AND in_bronze) AS in_both,
    count(*) FILTER (in_bronze IS NULL) AS topic_only,
    count(*) FILTER (in_topic IS NULL) AS bronze_only
FROM (SELECT DISTINCT event_id, kafka_timestamp, true AS in_topic FROM decoded)
FULL JOIN (SELECT DISTINCT event_id, kafka_timestamp, true AS in_bronze FROM bronze_events)
    USING (event_id, kafka_timestamp)
WHERE event_id IS NOT NULL
GROUP BY ALL
