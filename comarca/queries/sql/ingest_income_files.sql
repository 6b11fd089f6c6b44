SELECT * FROM delivered_income
WHERE file_id IN (
    SELECT first(file_id ORDER BY received_at, file_id) FROM income_files GROUP BY file_bytes)
