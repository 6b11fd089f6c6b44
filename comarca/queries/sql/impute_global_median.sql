SELECT row_id, municipios, cp, periodo, coalesce(amount, median(amount) OVER ()) AS amount
FROM parsed_income
