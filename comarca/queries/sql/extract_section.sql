SELECT row_id, secciones, seccion FROM parsed_income
