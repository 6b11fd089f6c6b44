-- The last published revision of each income figure.
SELECT *, count(DISTINCT revision_id) OVER figure AS revisions FROM income_revisions
WINDOW figure AS (PARTITION BY municipios, distritos, secciones, periodo)
QUALIFY row_number() OVER (figure ORDER BY published_at DESC NULLS LAST, revision_id DESC) = 1
