SELECT municipios, cp, periodo, municipio, report_id, line_no FROM merge_income_crime
