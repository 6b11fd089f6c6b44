SELECT text_id AS file_id, line_no, line_text AS text FROM text_lines
WHERE source = 'crime' AND line_text <> ''
