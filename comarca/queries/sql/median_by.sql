SELECT municipios, cp, periodo, median(amount) AS median_amount FROM parsed_income
WHERE cp IS NOT NULL AND periodo IS NOT NULL GROUP BY ALL
