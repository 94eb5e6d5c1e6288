SELECT kafka_timestamp::DATE AS arrival_date, device_type, app_version, count(*) AS n_rows,
    count(*) FILTER (route = 'rejected_schema') AS rejected_schema,
    count(*) FILTER (route = 'rejected_geo') AS rejected_geo,
    count(*) FILTER (route = 'accepted' AND event_ts IS NULL) AS unreadable_time,
    avg((route != 'accepted')::INT) AS reject_rate
FROM checked
GROUP BY ALL
