SELECT periodo, decile::INTEGER AS decile, count(*) AS areas, min(income) AS min_income,
    max(income) AS max_income, sum(crimes)::BIGINT AS crimes, sum(sections)::BIGINT AS sections,
    sum(crimes) / sum(sections) AS pooled_rate, median(crime_rate) AS median_rate
FROM (
    SELECT *, 10 * (row_number() OVER (PARTITION BY periodo ORDER BY income, municipio) - 1)
        // count(*) OVER (PARTITION BY periodo) + 1 AS decile
    FROM area_year_panel WHERE income IS NOT NULL AND crime_rate IS NOT NULL)
GROUP BY periodo, decile
