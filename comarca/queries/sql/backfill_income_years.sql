SELECT municipios, cp, periodo, median(filled) AS total_imputed
FROM (
    SELECT *, coalesce(group_filled, median(group_filled) OVER (PARTITION BY periodo)) AS filled
    FROM (
        SELECT *, coalesce(amount, median(amount) OVER (PARTITION BY municipios, periodo))
            AS group_filled
        FROM parsed_income WHERE cp IS NOT NULL AND periodo IS NOT NULL))
GROUP BY ALL
