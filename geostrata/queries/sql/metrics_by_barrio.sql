SELECT * FROM barrio_days
