-- The step up to the income at each place lies between that many poorer and richer sections.
SELECT municipios, cp, periodo, count(*) AS sections, min(income) AS min_income,
    max(income) AS max_income, avg(income) AS mean_income,
    sum(step * poorer * (size - poorer)) / (sections * sections * mean_income) AS gini
FROM (
    SELECT *, income - lag(income) OVER rising AS step, row_number() OVER rising - 1 AS poorer,
        count(*) OVER (PARTITION BY municipios, cp, periodo) AS size
    FROM section_incomes
    WINDOW rising AS (PARTITION BY municipios, cp, periodo ORDER BY income, seccion))
GROUP BY municipios, cp, periodo HAVING sections >= 2
