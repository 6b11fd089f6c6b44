SELECT municipios, cp, periodo, total_imputed AS income, previous_income,
    if(previous_income > 0, income / previous_income, NULL) AS ratio,
    if(income IS NULL, NULL,
        rank() OVER (PARTITION BY periodo ORDER BY round(total_imputed, 6) DESC)) AS standing
FROM backfill_income_years
LEFT JOIN (
    SELECT municipios, cp, periodo + 1 AS periodo, total_imputed AS previous_income
    FROM backfill_income_years
) USING (municipios, cp, periodo)
