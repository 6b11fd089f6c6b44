SELECT row_id, municipios, cp, periodo, amount, if(municipios IS NULL OR periodo IS NULL, NULL,
    coalesce(amount, median(amount) OVER (PARTITION BY municipios, periodo))) AS total_imputed
FROM parsed_income
