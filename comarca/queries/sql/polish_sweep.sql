-- One sweep of median polish: new section effects, then new year effects.
SELECT * EXCLUDE (trend), median(ln(income) - effect) OVER (PARTITION BY periodo) AS trend
FROM (
    SELECT * EXCLUDE (effect),
        median(ln(income) - trend) OVER (PARTITION BY cp, municipios, seccion) AS effect
    FROM input)
