SELECT row_id, cp, municipios, periodo, amount, filled AS total_imputed,
    CASE WHEN cp IS NULL THEN 'no_key' WHEN amount IS NOT NULL THEN 'observed'
        WHEN group_filled IS NOT NULL THEN 'group' ELSE 'overall' END AS origin
FROM filled_figures(income_rows)
