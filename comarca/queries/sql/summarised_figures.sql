-- The median filled amount per name, code and year.
SELECT municipios, cp, periodo, median(filled) AS total_imputed
FROM filled_figures(input) WHERE cp IS NOT NULL GROUP BY ALL
