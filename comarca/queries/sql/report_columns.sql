-- Every header position of the delivered and the landed crime reports.
WITH header_cells AS (
    SELECT source, text_id, unnest(range(greatest(len(u.fields), len(l.fields)))) AS column_no,
        trim(unnest(u.fields), {space}) AS upper_cell,
        nullif(trim(unnest(l.fields), {space}), '') AS lower_label
    FROM line_fields u JOIN line_fields l USING (source, text_id)
    WHERE source IN ('crime', 'landed') AND u.place = 6 AND l.place = 7
), filled AS (
    SELECT *, last_value(if(upper_cell = '' OR upper_cell LIKE 'Unnamed%', NULL, upper_cell)
        IGNORE NULLS) OVER (PARTITION BY source, text_id ORDER BY column_no) AS upper_label
    FROM header_cells
), named AS (
    SELECT *, coalesce(upper_label, 'nan') || '_' || lower_label AS flat,
        split_part(flat, '_', 1) AS left_piece,
        replace(trim(left_piece[instr(left_piece, '.') + 1:], '- .'), ' ', '_') AS crime_type,
        regexp_extract(flat[instr(flat, '_') + 1:], '[^' || {space} || ']*$') AS year_text,
        if(column_no > 0, crime_type || '_' || year_text, NULL) AS measure
    FROM filled)
SELECT source, text_id, column_no, upper_label, lower_label, measure, crime_type,
    try_cast(regexp_extract(year_text, '^[0-9]{4}$') AS BIGINT) AS periodo,
    trim(regexp_replace(lower_label, '[^' || {space} || ']*$', ''), {space}) AS span,
    count(measure) OVER (PARTITION BY source, text_id, measure) > 1 AS clash
FROM named
