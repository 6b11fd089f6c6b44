-- The lines of all delivered files and landed reports, each with its place and its text's length.
SELECT *,
    row_number() OVER (PARTITION BY source, text_id ORDER BY line_no) AS place,
    count(*) OVER (PARTITION BY source, text_id) AS length
FROM (
    SELECT source, file_id AS text_id, generate_subscripts(lines, 1) AS line_no,
        regexp_replace(unnest(lines), '\r?\n$', '') AS line_text
    FROM (
        SELECT source, file_id, CASE source
            WHEN 'contact' THEN regexp_extract_all(text, '(?:[^"\n]|"[^"]*")+\n?|\n')
            ELSE regexp_extract_all(text, '[^\n]+\n?|\n') END AS lines
        FROM delivered_texts)
    UNION ALL
    SELECT 'landed', report_id, line_no, line_text FROM crime_lines)
