SELECT periodo,
    CASE WHEN distrito IS NOT NULL THEN 'district' WHEN cp IS NOT NULL THEN 'municipality'
        WHEN province IS NOT NULL THEN 'province' ELSE 'country' END AS geo_level,
    province, cp, municipios, distrito, count(*) AS figures, median(amount) AS median_income
FROM (SELECT *, cp[:2] AS province FROM parsed_income)
WHERE periodo IS NOT NULL AND cp IS NOT NULL AND distrito IS NOT NULL AND seccion IS NOT NULL
    AND amount IS NOT NULL
GROUP BY periodo, ROLLUP (province, (cp, municipios), distrito)
