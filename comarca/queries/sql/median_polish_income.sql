WITH polished AS (
    SELECT *
    FROM polish_sweep(polish_sweep(polish_sweep(polish_sweep(polish_sweep(unpolished_cells)))))
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT {periodo: periodo, trend: trend}) FROM polished),
        recursive := true)
    FROM (SELECT DISTINCT cp, municipios, seccion, effect FROM polished))
SELECT cp, municipios, seccion, periodo, income AS observed, exp(effect + trend) AS fitted
FROM grid LEFT JOIN section_incomes USING (cp, municipios, seccion, periodo)
