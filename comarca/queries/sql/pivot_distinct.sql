SELECT * EXCLUDE (total_dnis) FROM join_totals_pivot WHERE Piso IS NOT NULL
