SELECT municipios, cp, periodo, count(*) FILTER (origin = 'observed') AS observed_rows,
    count(*) FILTER (origin = 'group') AS group_rows,
    count(*) FILTER (origin = 'overall') AS overall_rows,
    (group_rows + overall_rows) / count(*) AS imputed_share,
    median(amount) AS observed_median, median(total_imputed) AS total_imputed
FROM impute_income_rows WHERE cp IS NOT NULL GROUP BY municipios, cp, periodo
