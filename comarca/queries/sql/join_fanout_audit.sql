SELECT municipios, cp, periodo, count(DISTINCT [report_id, line_no]) AS crime_matches,
    count(DISTINCT contact_cp) AS contact_matches, count(*) AS final_rows
FROM enriched_areas GROUP BY ALL HAVING final_rows > 1
