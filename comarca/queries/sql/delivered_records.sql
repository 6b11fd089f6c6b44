-- The header, as record 0, and the records of the contact and income files with a good header.
SELECT source, text_id AS file_id, record_no, header, cells, len(fields) < len(header) AS short,
    len([field FOR field IN fields[len(header) + 1:] IF field <> '']) > 0 AS overlong
FROM (
    SELECT *, row_number() OVER in_file - 1 AS record_no, first(fields) OVER in_file AS header
    FROM line_fields
    WHERE source IN ('contact', 'income') AND line_text <> ''
    WINDOW in_file AS (PARTITION BY source, text_id ORDER BY line_no))
WHERE list_has_all(header, CASE source
    WHEN 'contact' THEN ['sessionID', 'DNI', 'CP', 'funnel_Q']
    ELSE ['Municipios', 'Distritos', 'Secciones', 'Periodo', 'Total'] END)
