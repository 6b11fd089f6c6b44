SELECT row_id, total, amount FROM parsed_income
