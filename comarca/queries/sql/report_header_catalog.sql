SELECT text_id AS report_id, column_no::INTEGER AS column_no, upper_label, lower_label,
    if(column_no = 0, 'Municipio', measure) AS column_name,
    CASE WHEN column_no = 0 THEN 'label' WHEN lower_label IS NULL THEN 'dropped'
        WHEN clash THEN 'clash' ELSE 'measure' END AS status
FROM report_columns WHERE source = 'landed'
