-- Raw income figures with their codes, name and amount.
SELECT * EXCLUDE (municipios),
    nullif(regexp_extract(raw.municipios, '^(\p{Nd}{5})[' || {space} || ']', 1), '') AS cp,
    if(cp IS NULL, NULL, split_part(ltrim(raw.municipios[6:], {space}), chr(10), 1)) AS municipios,
    nullif(regexp_extract(distritos, 'distrito[' || {space} || ']+(\p{Nd}+)\n?$', 1), '')
        AS distrito,
    nullif(regexp_extract(secciones, 'sección[' || {space} || ']+(\p{Nd}+)\n?$', 1), '') AS seccion,
    if(regexp_full_match(total, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast(total AS DOUBLE)), try_cast(total AS DOUBLE), NULL) AS amount
FROM input raw
