SELECT row_id, distritos, distrito FROM parsed_income
