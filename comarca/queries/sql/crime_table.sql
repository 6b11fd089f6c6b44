SELECT text_id AS report_id, * EXCLUDE (source, text_id) FROM wide_reports WHERE source = 'landed'
