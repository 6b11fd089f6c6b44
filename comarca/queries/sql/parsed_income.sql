-- The landed income rows with their codes, name and amount.
SELECT * FROM parsed_figures(income_rows)
