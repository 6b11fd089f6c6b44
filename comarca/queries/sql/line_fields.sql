-- Every line with its unquoted fields, and the same with missing marks as null.
SELECT *, [CASE WHEN field NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A',
    'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN',
    '-1.#QNAN') THEN field END FOR field IN fields] AS cells
FROM (
    SELECT *, [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^;]*);', 1)] AS fields
    FROM text_lines)
