-- The section incomes before the first sweep of median polish.
SELECT *, 0::DOUBLE AS effect, 0::DOUBLE AS trend FROM section_incomes
