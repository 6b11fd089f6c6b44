-- The cells of the landed reports, with the count of the latest edition where there is one.
SELECT source, text_id, line_no, measure, coalesce(edition.cases, cell.cases) AS cases
FROM report_cells cell
LEFT JOIN upsert_crime_editions edition ON edition.municipio = cell.place
    AND edition.crime_type = cell.crime_type AND edition.span = cell.span
    AND edition.periodo = cell.periodo
WHERE source = 'landed'
