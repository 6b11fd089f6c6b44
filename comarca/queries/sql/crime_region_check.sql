SELECT report_id, measure, max(cases) FILTER (line_no = region_line) AS stated,
    coalesce(sum(cases) FILTER (line_no <> region_line), 0)::BIGINT AS summed,
    stated - summed AS gap
FROM report_cells
JOIN (
    SELECT report_id, min(line_no) AS region_line FROM crime_table
    WHERE municipio LIKE 'REGIÓN%' GROUP BY ALL
) ON source = 'landed' AND text_id = report_id
GROUP BY report_id, measure
