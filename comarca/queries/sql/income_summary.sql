SELECT * FROM summarised_figures(income_rows)
