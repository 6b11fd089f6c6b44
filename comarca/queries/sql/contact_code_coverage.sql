SELECT cp,
    CASE WHEN cp IS NULL THEN 'missing'
        WHEN NOT regexp_full_match(code, '[0-9]{5}') THEN 'malformed'
        WHEN code NOT IN (SELECT cp FROM income_summary) THEN 'no_income'
        WHEN code NOT IN (SELECT cp FROM merge_income_crime) THEN 'no_crime'
        ELSE 'joined' END AS status,
    log_rows, dnis
FROM (
    SELECT cp, trim(cp, {space}) AS code, count(*) AS log_rows, count(DISTINCT dni) AS dnis
    FROM contact_log GROUP BY cp)
