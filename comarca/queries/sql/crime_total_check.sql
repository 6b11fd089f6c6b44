SELECT text_id AS report_id, line_no, periodo, municipio,
    max(cases) FILTER (crime_type = 'TOTAL_INFRACCIONES_PENALES') AS stated,
    coalesce(sum(cases) FILTER (is_main), 0)::BIGINT AS summed,
    count(*) FILTER (is_main AND cases IS NULL) AS null_cells
FROM (
    SELECT *, crime_type <> 'TOTAL_INFRACCIONES_PENALES' AND crime_type NOT LIKE '%.%' AS is_main
    FROM report_cells WHERE source = 'landed' AND periodo IS NOT NULL)
GROUP BY ALL HAVING stated <> summed
