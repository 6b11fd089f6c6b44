SELECT crime_type, periodo,
    (row_number() OVER (type_year ORDER BY cases DESC, municipio))::INTEGER AS place,
    municipio, cases, cases / sum(cases) OVER type_year AS share
FROM crime_counts_long WHERE cases > 0
WINDOW type_year AS (PARTITION BY crime_type, periodo)
QUALIFY place <= 10
