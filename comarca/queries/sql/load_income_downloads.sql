SELECT * FROM summarised_figures(delivered_income)
