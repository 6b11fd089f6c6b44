WITH incomes AS (
    SELECT *, trim(municipios, {space}) AS municipio FROM income_summary
    QUALIFY row_number() OVER (PARTITION BY municipio, periodo ORDER BY municipios, cp) = 1
), sizes AS (
    SELECT cp, municipios, count(DISTINCT seccion) AS sections FROM parsed_income GROUP BY ALL
), totals AS (
    SELECT * FROM crime_counts_long WHERE crime_type = 'TOTAL_INFRACCIONES_PENALES'
), homes AS (
    SELECT * FROM crime_counts_long WHERE crime_type = 'Robos_en_vivienda')
SELECT municipio, periodo, cp, total_imputed AS income, sections, totals.cases AS crimes,
    homes.cases AS burglaries, crimes / nullif(sections, 0) AS crime_rate, total_dnis AS callers,
    chalet / nullif(callers, 0) AS chalet_share, alquiler / nullif(callers, 0) AS rent_share,
    alarma / nullif(callers, 0) AS alarm_share
FROM incomes JOIN sizes USING (cp, municipios) JOIN totals USING (municipio, periodo)
LEFT JOIN homes USING (municipio, periodo) LEFT JOIN contact_profile USING (cp)
