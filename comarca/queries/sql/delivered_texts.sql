-- Every delivered file with its decoded text, which is null if it is not valid UTF-8.
SELECT 'contact' AS source, *, regexp_replace(try(decode(file_bytes)), '^\x{FEFF}', '') AS text
FROM contact_files
UNION ALL
SELECT 'income', *, regexp_replace(try(decode(file_bytes)), '^\x{FEFF}', '')
FROM income_files
UNION ALL
SELECT 'crime', *, array_to_string(
    [chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(hex(file_bytes), '..')], '')
FROM crime_files
