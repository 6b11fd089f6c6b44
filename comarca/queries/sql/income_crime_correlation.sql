WITH pairs AS (
    SELECT crime_type, periodo, income, cases / sections AS rate
    FROM area_year_panel JOIN crime_counts_long USING (municipio, periodo)
    WHERE income IS NOT NULL AND sections > 0
), ranked AS (
    -- The rank from below minus that from above is linear in the average rank.
    SELECT *,
        rank() OVER (pool ORDER BY income) - rank() OVER (pool ORDER BY income DESC) AS by_income,
        rank() OVER (pool ORDER BY rate) - rank() OVER (pool ORDER BY rate DESC) AS by_rate
    FROM pairs WINDOW pool AS (PARTITION BY crime_type, periodo))
SELECT crime_type, periodo, count(*) AS areas, nullif(corr(income, rate), 'NaN') AS pearson,
    nullif(corr(by_income, by_rate), 'NaN') AS spearman
FROM ranked GROUP BY ALL
