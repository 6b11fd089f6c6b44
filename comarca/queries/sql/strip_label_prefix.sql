SELECT report_id, line_no, municipio FROM crime_table
