SELECT user_id, count(*) AS n_events, count(DISTINCT fecha) AS active_days,
    avg((hora_del_dia NOT BETWEEN 6 AND 21)::INT) AS night_share,
    avg((isodow(event_ts) >= 6)::INT) AS weekend_share,
    coalesce(sum(distance_m), 0) AS path_m,
    avg(latitude) AS centre_lat, avg(longitude) AS centre_lon,
    if(path_m = 0, 0, sqrt(var_pop(latitude * 111200) + var_pop(longitude * 91500))) AS radius_m
FROM steps
GROUP BY user_id
