SELECT row_id, cp, funnel_q, coalesce(matches, 0) AS areas, income, crime_rate
FROM contact_log
LEFT JOIN (
    SELECT cp AS code, periodo, count(*) AS matches, median(income) AS income,
        sum(crimes) FILTER (sections > 0) / nullif(sum(sections), 0) AS crime_rate
    FROM area_year_panel GROUP BY cp, periodo
) ON code = trim(cp, {space}) AND periodo = year(timezone('UTC', answered_at))
