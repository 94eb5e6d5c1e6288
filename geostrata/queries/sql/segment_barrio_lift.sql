SELECT *, usuarios_unicos / sum(usuarios_unicos) OVER (PARTITION BY barrio) AS barrio_share,
    barrio_share * sum(usuarios_unicos) OVER () / sum(usuarios_unicos) OVER (PARTITION BY segmento)
        AS lift
FROM (SELECT barrio, segmento, count(DISTINCT user_id) AS usuarios_unicos FROM located GROUP BY ALL)
