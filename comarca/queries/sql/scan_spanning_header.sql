SELECT text_id AS file_id, line_no, column_no::INTEGER AS column_no, upper_label, lower_label,
    cells[column_no + 1] AS cell
FROM line_fields
JOIN (
    SELECT *, count(*) OVER (PARTITION BY source, text_id) AS width FROM report_columns
) USING (source, text_id)
WHERE source = 'crime' AND line_text <> '' AND place BETWEEN 8 AND length - 7
    AND len([field FOR field IN fields[width + 1:] IF field <> '']) = 0
