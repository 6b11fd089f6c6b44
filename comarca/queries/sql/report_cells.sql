-- Every measure of every kept body line. `place` is the name, if the line is a municipality's.
SELECT source, text_id, line_no, municipio, measure, crime_type, span, periodo,
    if(label LIKE '- Municipio de%', nullif(trim(municipio, {space}), ''), NULL) AS place,
    try_cast(regexp_extract(cells[column_no + 1], '^ *([0-9]{1,18}) *$', 1) AS BIGINT) AS cases
FROM report_body_lines JOIN report_columns USING (source, text_id)
WHERE NOT overlong AND measure IS NOT NULL
