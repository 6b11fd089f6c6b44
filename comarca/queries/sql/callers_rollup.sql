WITH known AS (
    SELECT dni, funnel_q, trim(cp, {space}) AS code, code[:2] AS province FROM contact_log
    WHERE dni IS NOT NULL AND regexp_full_match(code, '[0-9]{5}')
), counted AS (
    SELECT * FROM known WHERE funnel_q IS NOT NULL
    UNION ALL
    SELECT * REPLACE (NULL AS funnel_q) FROM known)
SELECT CASE WHEN code IS NOT NULL THEN 'code' WHEN province IS NOT NULL THEN 'province'
        ELSE 'country' END AS geo_level,
    province, code AS cp, funnel_q AS answer, count(DISTINCT dni) AS dnis
FROM counted GROUP BY funnel_q, ROLLUP (province, code)
