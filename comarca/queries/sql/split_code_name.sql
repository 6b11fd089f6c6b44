SELECT row_id, raw.municipios, cp, parsed.municipios AS name
FROM income_rows raw JOIN parsed_income parsed USING (row_id)
