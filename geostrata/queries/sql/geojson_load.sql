SELECT file_name, feature_no, nombre, comuna, geometry ->> 'type' AS geometry_type,
    count(DISTINCT member_no)::INT AS n_polygons,
    (count(DISTINCT (member_no, ring_no)) FILTER (ring_no > 1))::INT AS n_holes,
    count(x1)::INT AS n_edges,
    min(least(x1, x2)) AS min_lon, max(greatest(x1, x2)) AS max_lon,
    min(least(y1, y2)) AS min_lat, max(greatest(y1, y2)) AS max_lat
FROM file_features LEFT JOIN edges ON source = file_name AND id = feature_no
GROUP BY ALL
