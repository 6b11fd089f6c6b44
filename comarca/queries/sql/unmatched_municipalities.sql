SELECT municipio, min(side) AS side, count(*) AS lost_rows
FROM (
    SELECT trim(municipios, {space}) AS municipio, 'income' AS side FROM income_summary
    UNION ALL
    SELECT trim(municipio, {space}), 'crime' FROM crime_table WHERE municipio IS NOT NULL) named
GROUP BY municipio HAVING count(DISTINCT named.side) = 1
