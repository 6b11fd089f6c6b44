SELECT *, cases_2020 - cases_2019 AS difference, cases_2020 / nullif(cases_2019, 0) AS ratio,
    sum(cases_2020) FILTER (cases_2019 IS NOT NULL) OVER of_type
        / nullif(sum(cases_2019) FILTER (cases_2020 IS NOT NULL) OVER of_type, 0) AS overall_ratio
FROM (
    SELECT municipio, crime_type, max(cases) FILTER (periodo = 2019) AS cases_2019,
        max(cases) FILTER (periodo = 2020) AS cases_2020
    FROM crime_counts_long WHERE periodo IN (2019, 2020) GROUP BY ALL)
WINDOW of_type AS (PARTITION BY crime_type)
