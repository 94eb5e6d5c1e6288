-- Views that the statements in this folder build on.
WITH
checked AS (
    SELECT *, CASE
        WHEN event_id IS NULL OR user_id IS NULL OR "timestamp" IS NULL
            OR latitude IS NULL OR longitude IS NULL THEN 'rejected_schema'
        WHEN latitude BETWEEN -34.70 AND -34.53 AND longitude BETWEEN -58.53 AND -58.35
            THEN 'accepted'
        ELSE 'rejected_geo' END AS route
    FROM bronze_events
),
accepted AS (SELECT * EXCLUDE (route) FROM checked WHERE route = 'accepted'),
events AS (
    SELECT *, event_ts::DATE AS fecha, hour(event_ts)::INT AS hora_del_dia,
        dayname(event_ts) AS dia_semana
    FROM accepted
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_timestamp, user_id,
        "timestamp", latitude, longitude, device_type, app_version, event_ts) = 1
),

-- The topic, decoded.
messages AS (
    SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS doc
    FROM (SELECT *, try_cast(try(decode(value)) AS JSON) AS parsed FROM topic_records)
),
decoded AS (
    SELECT kafka_partition, kafka_offset,
        doc ->> 'event_id' AS event_id, doc ->> 'user_id' AS user_id,
        doc ->> 'timestamp' AS "timestamp",
        CASE WHEN json_type(doc, 'latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            AND NOT isinf(try_cast(doc ->> 'latitude' AS DOUBLE))
            THEN (doc ->> 'latitude')::DOUBLE END AS latitude,
        CASE WHEN json_type(doc, 'longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            AND NOT isinf(try_cast(doc ->> 'longitude' AS DOUBLE))
            THEN (doc ->> 'longitude')::DOUBLE END AS longitude,
        doc ->> 'device_type' AS device_type, doc ->> 'app_version' AS app_version,
        kafka_timestamp,
        CASE
            WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?')
                THEN try_cast("timestamp" AS TIMESTAMP)
            WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d[T ][\d:.]{8,}(Z|[+-][\d:]+)')
                THEN make_timestamp(epoch_us(try_cast("timestamp" AS TIMESTAMPTZ)))
        END AS event_ts
    FROM messages
),
topic_accepted AS (
    SELECT * EXCLUDE (kafka_partition, kafka_offset) FROM decoded
    WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND "timestamp" IS NOT NULL
        AND latitude BETWEEN -34.70 AND -34.53 AND longitude BETWEEN -58.53 AND -58.35
),
merged_events AS (
    SELECT * FROM (SELECT *, false AS from_topic FROM accepted
        UNION ALL SELECT *, true FROM topic_accepted)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_timestamp, user_id,
        "timestamp", latitude, longitude, device_type, app_version, event_ts, from_topic) = 1
),
repairs AS (
    SELECT * FROM (
        SELECT *, 'swapped' AS repair, longitude AS new_lat, latitude AS new_lon FROM checked
        UNION ALL SELECT *, 'sign', -abs(latitude), -abs(longitude) FROM checked)
    WHERE route = 'rejected_geo'
        AND new_lat BETWEEN -34.70 AND -34.53 AND new_lon BETWEEN -58.53 AND -58.35
),

-- Polygons, and every position tested against every edge at its latitude.
collections AS (
    SELECT file_name, CASE WHEN try(file_text ->> 'type') = 'FeatureCollection'
        AND try(json_type(file_text, 'features')) = 'ARRAY'
        THEN json_extract(file_text, '$.features[*]') END AS features
    FROM geojson_files
),
file_features AS (
    SELECT file_name, n - 1 AS feature_no, feature ->> '$.properties.nombre' AS nombre,
        feature ->> '$.properties.comuna' AS comuna, feature ->> '$.geometry' AS geometry
    FROM collections, unnest(features) WITH ORDINALITY AS f(feature, n)
),
rings AS (
    SELECT source, id, member_no, ring_no, ring
    FROM (
        SELECT source, id, CASE try(geometry ->> 'type')
            WHEN 'Polygon' THEN [try((geometry -> 'coordinates')::DOUBLE[][][])]
            WHEN 'MultiPolygon' THEN try((geometry -> 'coordinates')::DOUBLE[][][][]) END AS members
        FROM (SELECT 'barrios' AS source, feature_no AS id, geometry FROM barrios
            UNION ALL SELECT 'geofences', fence_id, geometry FROM geofences
            UNION ALL SELECT file_name, feature_no, geometry FROM file_features)),
        unnest(members) WITH ORDINALITY AS m(member, member_no),
        unnest(member) WITH ORDINALITY AS r(ring, ring_no)
),
edges AS (
    SELECT source, id, member_no, ring_no, p[1] AS x1, p[2] AS y1, q[1] AS x2, q[2] AS y2
    FROM (SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS p, unnest(ring[2:]) AS q FROM rings)
),
positions AS (
    SELECT latitude, longitude FROM accepted
    UNION SELECT latitude, longitude FROM topic_accepted
    UNION SELECT new_lat, new_lon FROM repairs
),
inside AS (
    SELECT DISTINCT source, id, latitude, longitude
    FROM positions JOIN edges ON latitude BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY source, id, member_no, latitude, longitude
    HAVING count(*) FILTER ((y1 > latitude) != (y2 > latitude)
            AND longitude - x1 < (x2 - x1) * (latitude - y1) / (y2 - y1)) % 2 = 1
        AND NOT bool_or((x2 - x1) * (latitude - y1) = (y2 - y1) * (longitude - x1)
            AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2))
),
barrio_at AS (
    SELECT DISTINCT ON (latitude, longitude)
        latitude, longitude, feature_no, nombre AS barrio, comuna
    FROM inside JOIN barrios ON source = 'barrios' AND id = feature_no
    ORDER BY feature_no
),

-- Silver and gold.
silver AS (
    SELECT * FROM events LEFT JOIN app_users USING (user_id)
    LEFT JOIN barrio_at USING (latitude, longitude)
),
located AS (SELECT * FROM silver WHERE barrio IS NOT NULL),
barrio_days AS (
    SELECT fecha, barrio, comuna, count(*) AS total_eventos,
        count(DISTINCT user_id) AS usuarios_unicos
    FROM located GROUP BY ALL
),
segment_hours AS (
    SELECT segmento, hora_del_dia, barrio, count(*) AS total_eventos FROM located GROUP BY ALL
),
age_weekdays AS (
    SELECT rango_etario, dia_semana, barrio, count(*) AS total_eventos FROM located GROUP BY ALL
),
rule_matches AS (
    SELECT user_id, fecha, barrio, 'Premium' AS segmento_objetivo,
        hora_del_dia::TEXT AS franja_horaria
    FROM located WHERE segmento = 'Premium' AND hora_del_dia NOT BETWEEN 6 AND 21
    UNION ALL
    SELECT user_id, fecha, barrio, 'Joven', dia_semana
    FROM located WHERE rango_etario = 'Joven' AND isodow(event_ts) >= 6
),
rule_slots AS (
    SELECT barrio, segmento_objetivo, franja_horaria, count(*) AS n FROM rule_matches GROUP BY ALL
),

-- Each event beside the same user's previous one.
steps AS (
    SELECT *, lag(event_id) OVER w AS previous_event_id,
        lag(latitude) OVER w AS previous_lat, lag(longitude) OVER w AS previous_lon,
        epoch_us(event_ts - lag(event_ts) OVER w) / 1e6 AS gap_seconds,
        sqrt(((latitude - previous_lat) * 111200) ** 2 + ((longitude - previous_lon) * 91500) ** 2)
            AS distance_m
    FROM events WHERE event_ts IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, event_id)
),
barrio_steps AS (
    SELECT *, lag(event_id) OVER w AS previous_event_id, lag(barrio) OVER w AS previous_barrio,
        lag(event_ts) OVER w AS previous_ts, epoch_us(event_ts - previous_ts) / 1e6 AS gap_seconds
    FROM located WHERE event_ts IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, event_id)
),

-- The user exports.
export_fields AS (
    SELECT *, list_transform(
        regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')) AS f
    FROM user_csv_lines WHERE line_no > 1 AND csv_line != ''
),
exported_users AS (
    SELECT exported_at, export_id, line_no, f[1] AS user_id, f[2] AS nombre,
        try_cast(f[3] AS INT) AS edad, f[4] AS rango_etario, f[5] AS genero, f[6] AS segmento,
        try_cast(f[7] AS DATE) AS fecha_alta, f[8] AS provincia
    FROM export_fields
    WHERE len(f) = 8 AND user_id IS NOT NULL
        AND (f[3] IS NULL OR regexp_full_match(f[3], '[+-]?\d+') AND edad IS NOT NULL)
        AND (f[7] IS NULL OR f[7] = fecha_alta::TEXT)
),
latest_exported AS (
    SELECT DISTINCT ON (user_id) * EXCLUDE (exported_at, export_id, line_no) FROM exported_users
    ORDER BY exported_at DESC, export_id DESC, line_no DESC
)
