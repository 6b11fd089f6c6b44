-- The first landed row of each income figure.
SELECT * FROM income_rows
QUALIFY row_number() OVER (
    PARTITION BY municipios, distritos, secciones, periodo ORDER BY row_id) = 1
