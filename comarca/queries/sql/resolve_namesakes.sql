WITH codes AS (
    SELECT DISTINCT trim(municipios, {space}) AS name, cp FROM income_summary
), named AS (
    SELECT text_id AS report_id, line_no, trim(municipio, {space}) AS name FROM report_body_lines
    WHERE source = 'landed' AND NOT overlong AND label LIKE '- Municipio de%' AND name <> ''
), counted AS (
    SELECT report_id, line_no, name, count(cp) AS candidates, min(cp) AS least_code
    FROM named LEFT JOIN codes USING (name) GROUP BY ALL
), guided AS (
    SELECT line.*,
        first(other.least_code ORDER BY abs(other.line_no - line.line_no), other.line_no) AS guide
    FROM counted line
    LEFT JOIN counted other ON other.report_id = line.report_id AND other.candidates = 1
    GROUP BY ALL)
SELECT report_id, line_no, guided.name AS municipio, candidates,
    CASE WHEN candidates = 0 THEN 'unmatched' WHEN candidates = 1 THEN 'unique'
        WHEN guide IS NULL THEN 'ambiguous' ELSE 'resolved' END AS status,
    first(cp ORDER BY abs(cp::INT - guide::INT), cp) AS cp
FROM guided LEFT JOIN codes ON codes.name = guided.name AND guide IS NOT NULL
GROUP BY ALL
