SELECT export_id, line_no, user_id IS NOT NULL AS accepted,
    user_id, nombre, edad, rango_etario, genero, segmento, fecha_alta, provincia
FROM export_fields LEFT JOIN exported_users USING (export_id, line_no)
