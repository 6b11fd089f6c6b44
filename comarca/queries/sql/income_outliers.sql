SELECT row_id, municipios, cp, periodo, amount, group_median,
    median(abs(amount - group_median)) OVER area_year AS group_mad
FROM (
    SELECT *, median(amount) OVER (PARTITION BY municipios, cp, periodo) AS group_median
    FROM parsed_income WHERE cp IS NOT NULL AND periodo IS NOT NULL AND amount IS NOT NULL)
WINDOW area_year AS (PARTITION BY municipios, cp, periodo)
QUALIFY count(*) OVER area_year >= 5 AND group_mad > 0
    AND abs(amount - group_median) > 5 * group_mad
