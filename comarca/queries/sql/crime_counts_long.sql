SELECT place AS municipio, crime_type, periodo, first(cases ORDER BY text_id, line_no) AS cases
FROM report_cells
WHERE source = 'landed' AND place IS NOT NULL AND periodo IS NOT NULL AND cases IS NOT NULL
GROUP BY place, crime_type, periodo
