SELECT place AS municipio, crime_type, span, periodo, cases, file_id
FROM report_cells JOIN crime_files ON file_id = text_id
WHERE source = 'crime' AND place IS NOT NULL AND periodo IS NOT NULL AND cases IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY place, crime_type, span, periodo
    ORDER BY received_at DESC, file_id DESC, line_no) = 1
