WITH headers AS (
    SELECT source, file_id, generate_subscripts(header, 1) - 1 AS column_no,
        nullif(unnest(header), '') AS name
    FROM delivered_records WHERE record_no = 0
    UNION ALL
    SELECT source, text_id, column_no, if(column_no = 0, 'Municipio', measure)
    FROM report_columns WHERE source = 'crime'
    QUALIFY NOT bool_or(clash) OVER (PARTITION BY text_id)
), bodies AS (
    SELECT source, file_id, cells FROM delivered_records WHERE record_no > 0 AND NOT overlong
    UNION ALL SELECT source, text_id, cells FROM report_body_lines WHERE NOT overlong
), read_cells AS (
    SELECT source, file_id, column_no, name, cells[column_no + 1] AS cell,
        if(regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(cell AS DOUBLE)), try_cast(cell AS DOUBLE), NULL) AS amount,
        CASE WHEN cell IS NULL THEN 1 WHEN regexp_full_match(cell, ' *[+-]?[0-9]{1,18} *') THEN 2
            WHEN amount IS NOT NULL THEN 3 ELSE 4 END AS width
    FROM headers LEFT JOIN bodies USING (source, file_id))
SELECT source, file_id, column_no, name AS header, count(cell) AS filled, count(amount) AS numbers,
    min(amount) AS min_number, max(amount) AS max_number,
    ['empty', 'integer', 'decimal', 'text'][max(width)] AS file_type,
    ['empty', 'integer', 'decimal', 'text'][max(max(width)) OVER (PARTITION BY source, name)]
        AS source_type
FROM read_cells
GROUP BY source, file_id, column_no, name
