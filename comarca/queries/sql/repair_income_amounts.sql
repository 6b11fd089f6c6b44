WITH readings AS (
    SELECT *, if(amount <> amount_spanish, NULL, coalesce(amount, amount_spanish)) AS unambiguous,
        coalesce(if(municipios IS NULL, NULL, median(unambiguous) OVER (PARTITION BY municipios)),
            median(unambiguous) OVER ()) AS typical
    FROM parse_income_amounts JOIN parse_income_geography USING (row_id)
), chosen AS (
    SELECT *, CASE WHEN amount IS NULL THEN if(amount_spanish IS NULL, NULL, 'spanish')
        WHEN abs(ln((1 + abs(amount_spanish)) / (1 + abs(typical))))
            < abs(ln((1 + abs(amount)) / (1 + abs(typical)))) THEN 'spanish'
        ELSE 'plain' END AS notation
    FROM readings)
SELECT row_id, amount, if(notation = 'spanish', amount_spanish, amount) AS repaired_amount, notation
FROM chosen
