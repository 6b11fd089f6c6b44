-- The good records of all income downloads, repeated files included.
SELECT file_id, record_no,
    cells[list_position(header, 'Municipios')] AS municipios,
    cells[list_position(header, 'Distritos')] AS distritos,
    cells[list_position(header, 'Secciones')] AS secciones,
    try_cast(regexp_extract(cells[list_position(header, 'Periodo')], '^[0-9]{4}$') AS BIGINT)
        AS periodo,
    cells[list_position(header, 'Total')] AS total
FROM delivered_records
WHERE source = 'income' AND record_no > 0 AND NOT overlong
