SELECT text_id AS report_id, line_no, line_kind,
    if(line_kind = 'body', row_number() OVER (PARTITION BY text_id, line_kind ORDER BY line_no),
        NULL) AS body_no,
    line_text
FROM (
    SELECT *, CASE WHEN place <= 5 THEN 'preamble' WHEN place <= 7 THEN 'header'
        WHEN place > length - 7 THEN 'footer' WHEN line_text = '' THEN 'blank'
        ELSE 'body' END AS line_kind
    FROM text_lines WHERE source = 'landed')
