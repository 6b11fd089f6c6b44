WITH records AS (
    SELECT * FROM ingest_contact_files WHERE cp IS NOT NULL
), names AS (
    SELECT answer, row_number() OVER (PARTITION BY lower(answer) ORDER BY answer)
        + (lower(answer) IN ('cp', 'total_dnis'))::INTEGER AS turn
    FROM (SELECT DISTINCT funnel_q AS answer FROM records WHERE funnel_q IS NOT NULL)
), grid AS (
    SELECT cp, count(DISTINCT dni) AS total_dnis, count(funnel_q) > 0 AS answered,
        unnest((SELECT list(answer) FROM names)) AS answer
    FROM records GROUP BY cp)
SELECT cp, answer, if(turn = 1, answer, answer || '_' || turn) AS column_name, total_dnis,
    if(answered, coalesce(persons, 0), NULL) AS dnis
FROM grid JOIN names USING (answer)
LEFT JOIN (
    SELECT cp, funnel_q AS answer, count(DISTINCT dni) AS persons FROM records GROUP BY ALL
) USING (cp, answer)
