-- The kept body lines with the usual measures, whose counts come from the given cells.
SELECT source, text_id, line_no, lines.municipio,
    max(cases) FILTER (lower(measure) = 'robos_en_vivienda_2019') AS robos_en_vivienda_2019,
    max(cases) FILTER (lower(measure) = 'robos_en_vivienda_2020') AS robos_en_vivienda_2020,
    max(cases) FILTER (lower(measure) = 'robos_en_comercio_2019') AS robos_en_comercio_2019,
    max(cases) FILTER (lower(measure) = 'robos_en_comercio_2020') AS robos_en_comercio_2020,
    max(cases) FILTER (lower(measure) = 'robos_en_la_calle_2019') AS robos_en_la_calle_2019,
    max(cases) FILTER (lower(measure) = 'robos_en_la_calle_2020') AS robos_en_la_calle_2020,
    max(cases) FILTER (lower(measure) = 'hurtos_menores_2019') AS hurtos_menores_2019,
    max(cases) FILTER (lower(measure) = 'hurtos_menores_2020') AS hurtos_menores_2020,
    max(cases) FILTER (lower(measure) = 'robos_de_coches_2019') AS robos_de_coches_2019,
    max(cases) FILTER (lower(measure) = 'robos_de_coches_2020') AS robos_de_coches_2020,
    max(cases) FILTER (lower(measure) = 'robos_de_bicicletas_2019') AS robos_de_bicicletas_2019,
    max(cases) FILTER (lower(measure) = 'robos_de_bicicletas_2020') AS robos_de_bicicletas_2020,
    max(cases) FILTER (lower(measure) = 'estafas_2019') AS estafas_2019,
    max(cases) FILTER (lower(measure) = 'estafas_2020') AS estafas_2020,
    max(cases) FILTER (lower(measure) = 'amenazas_2019') AS amenazas_2019,
    max(cases) FILTER (lower(measure) = 'amenazas_2020') AS amenazas_2020,
    max(cases) FILTER (lower(measure) = 'agresiones_2019') AS agresiones_2019,
    max(cases) FILTER (lower(measure) = 'agresiones_2020') AS agresiones_2020,
    max(cases) FILTER (lower(measure) = 'vandalismo_2019') AS vandalismo_2019,
    max(cases) FILTER (lower(measure) = 'vandalismo_2020') AS vandalismo_2020,
    max(cases) FILTER (lower(measure) = 'allanamientos_2019') AS allanamientos_2019,
    max(cases) FILTER (lower(measure) = 'allanamientos_2020') AS allanamientos_2020,
    max(cases) FILTER (lower(measure) = 'incendios_provocados_2019') AS incendios_provocados_2019,
    max(cases) FILTER (lower(measure) = 'incendios_provocados_2020') AS incendios_provocados_2020,
    max(cases) FILTER (lower(measure) = 'contrabando_2019') AS contrabando_2019,
    max(cases) FILTER (lower(measure) = 'contrabando_2020') AS contrabando_2020,
    max(cases) FILTER (lower(measure) = 'otros_hechos_2019') AS otros_hechos_2019,
    max(cases) FILTER (lower(measure) = 'otros_hechos_2020') AS otros_hechos_2020,
    max(cases) FILTER (lower(measure) = 'total_infracciones_penales_2019')
        AS total_infracciones_penales_2019,
    max(cases) FILTER (lower(measure) = 'total_infracciones_penales_2020')
        AS total_infracciones_penales_2020
FROM report_body_lines lines LEFT JOIN input USING (source, text_id, line_no)
WHERE NOT overlong
GROUP BY ALL
