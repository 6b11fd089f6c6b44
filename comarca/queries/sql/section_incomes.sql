-- The median positive amount of each census section and year.
SELECT municipios, cp, seccion, periodo, median(amount) AS income FROM parsed_income
WHERE periodo IS NOT NULL AND cp IS NOT NULL AND seccion IS NOT NULL AND amount > 0 GROUP BY ALL
