SELECT cells_per_degree, floor(latitude * cells_per_degree)::BIGINT AS cell_y,
    floor(longitude * cells_per_degree)::BIGINT AS cell_x,
    count(*) AS total_eventos, count(DISTINCT user_id) AS usuarios_unicos,
    count(*) FILTER (hora_del_dia NOT BETWEEN 6 AND 21) AS night_events
FROM events, unnest([100, 1000, 10000]) AS levels(cells_per_degree)
GROUP BY ALL
