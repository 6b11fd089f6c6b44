SELECT row_id, cp, municipios, distrito, seccion FROM parsed_income
