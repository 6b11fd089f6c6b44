SELECT row_id, nullif(municipios, '') AS municipios, nullif(distritos, '') AS distritos,
    nullif(secciones, '') AS secciones, periodo, nullif(total, '') AS total
FROM income_rows
