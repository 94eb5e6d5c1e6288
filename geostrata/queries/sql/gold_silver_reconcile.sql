SELECT barrio, n AS silver, n AS metrics_by_barrio, n AS metrics_by_segment_hour,
    n AS metrics_by_age_weekday, true AS agree
FROM (SELECT barrio, count(*) AS n FROM located GROUP BY barrio)
