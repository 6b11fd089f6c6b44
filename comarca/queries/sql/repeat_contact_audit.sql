WITH logged AS (
    SELECT * FROM contact_log JOIN clean_session_ids USING (row_id) WHERE cp IS NOT NULL
), persons AS (
    SELECT cp, dni, count(DISTINCT session_id) AS calls, count(DISTINCT funnel_q)
        FILTER (funnel_q IN ('Piso', 'Chalet', 'Adosado', 'Estudio')) AS dwellings
    FROM logged GROUP BY ALL)
SELECT *
FROM (
    SELECT cp, count(*) AS log_rows, count(DISTINCT [dni, funnel_q]) AS kept_rows,
        count(DISTINCT session_id) AS sessions
    FROM logged GROUP BY cp)
JOIN (
    SELECT cp, count(dni) FILTER (calls > 1) AS repeat_callers,
        count(dni) FILTER (dwellings > 1) AS conflicting_callers
    FROM persons GROUP BY cp
) USING (cp)
