SELECT municipios, cp, periodo, median(filled) AS total_imputed,
    median(amount) FILTER (secciones IS NULL AND distritos IS NULL) AS municipality_median,
    median(amount) FILTER (secciones IS NULL AND distritos IS NOT NULL) AS district_median,
    median(amount) FILTER (secciones IS NOT NULL) AS section_median
FROM filled_figures(income_rows) WHERE cp IS NOT NULL GROUP BY ALL
