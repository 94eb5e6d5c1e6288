SELECT row_number() OVER (ORDER BY total_eventos DESC, fecha, barrio, comuna)::INT AS place, *
FROM barrio_days
QUALIFY place <= 10
