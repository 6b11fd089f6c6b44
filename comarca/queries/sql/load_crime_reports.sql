SELECT text_id AS file_id, * EXCLUDE (source, text_id) FROM wide_reports WHERE source = 'crime'
