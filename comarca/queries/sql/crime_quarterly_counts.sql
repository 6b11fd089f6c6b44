WITH quarters AS (
    SELECT *, list_position(['Enero-marzo', 'Enero-junio', 'Enero-septiembre', 'Enero-diciembre'],
        span) AS quarter_no
    FROM upsert_crime_editions)
SELECT municipio, crime_type, periodo, quarter_no, cases AS year_to_date,
    cases - if(quarter_no = 1, 0, earlier) AS quarter_cases
FROM quarters
LEFT JOIN (
    SELECT municipio, crime_type, periodo, quarter_no + 1 AS quarter_no, cases AS earlier
    FROM quarters
) USING (municipio, crime_type, periodo, quarter_no)
WHERE quarter_no > 0
