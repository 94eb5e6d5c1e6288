SELECT file_name, features IS NOT NULL AS readable, len(features) AS n_features,
    list_sort(list_distinct([f ->> '$.geometry.type' FOR f IN features])) AS geometry_types,
    list_sort([name FOR name IN [f ->> '$.properties.nombre' FOR f IN features] IF name NOT NULL])
        AS names
FROM collections
