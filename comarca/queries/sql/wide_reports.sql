-- The kept body lines with the usual measures.
SELECT * FROM widened_cells(report_cells)
