SELECT year(event_ts)::INT AS year, month(event_ts)::INT AS month,
    day(event_ts)::INT AS day, hour(event_ts)::INT AS hour,
    count(*) AS rows_before, count(DISTINCT whole_row) AS rows_after
FROM bronze_events AS whole_row
GROUP BY ALL
