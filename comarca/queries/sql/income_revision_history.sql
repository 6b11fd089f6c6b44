WITH entries AS (
    SELECT municipios, distritos, secciones, periodo, total, revision_id, published_at
    FROM (SELECT * FROM first_figures UNION ALL BY NAME SELECT * FROM income_revisions)
    QUALIFY row_number() OVER (PARTITION BY municipios, distritos, secciones, periodo, published_at
        ORDER BY revision_id DESC NULLS LAST) = 1
), changes AS (
    SELECT * FROM entries
    WINDOW figure AS (
        PARTITION BY municipios, distritos, secciones, periodo ORDER BY published_at NULLS FIRST)
    QUALIFY row_number() OVER figure = 1 OR total IS DISTINCT FROM (lag(total) OVER figure))
SELECT municipios, distritos, secciones, periodo, row_number() OVER versions AS version_no, total,
    revision_id, published_at AS valid_from, lead(published_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (
    PARTITION BY municipios, distritos, secciones, periodo ORDER BY published_at NULLS FIRST)
