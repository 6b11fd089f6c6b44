-- The non-empty body lines of the reports without clashing names.
SELECT source, text_id, line_no, cells, cells[1] AS label,
    regexp_replace(cells[1], '^- Municipio de[' || {space} || ']*', '') AS municipio,
    len(fields) < width AS short,
    len([field FOR field IN fields[width + 1:] IF field <> '']) > 0 AS overlong
FROM line_fields
JOIN (
    SELECT source, text_id, count(*) AS width FROM report_columns
    GROUP BY ALL HAVING NOT bool_or(clash)
) USING (source, text_id)
WHERE place BETWEEN 8 AND length - 7 AND line_text <> ''
