WITH observations AS (
    SELECT user_id, NULL::TIMESTAMP AS seen, segmento FROM app_users
    UNION ALL (
        SELECT DISTINCT ON (user_id, exported_at) user_id, exported_at, segmento
        FROM exported_users ORDER BY export_id DESC, line_no DESC)
),
starts AS (
    SELECT * FROM observations
    WINDOW w AS (PARTITION BY user_id ORDER BY seen NULLS FIRST)
    QUALIFY row_number() OVER w = 1 OR segmento IS DISTINCT FROM lag(segmento) OVER w
)
SELECT user_id, (row_number() OVER w)::INT AS version_no, segmento, seen AS valid_from,
    lead(seen) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY user_id ORDER BY seen NULLS FIRST)
