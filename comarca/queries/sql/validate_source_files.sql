WITH lines AS (
    SELECT source, file_id, record_no > 0 AS counted, short, overlong FROM delivered_records
    UNION ALL
    SELECT source, text_id, true, short, overlong FROM report_body_lines
    UNION ALL
    SELECT source, text_id, false, false, false FROM report_columns
    GROUP BY source, text_id HAVING NOT bool_or(clash)
), good AS (
    SELECT source, file_id, count(*) FILTER (counted) AS records,
        count(*) FILTER (short) AS short_records, count(*) FILTER (overlong) AS overlong_records
    FROM lines GROUP BY ALL)
SELECT source, file_id,
    CASE WHEN octet_length(file_bytes) = 0 THEN 'empty' WHEN text IS NULL THEN 'bad_encoding'
        WHEN records IS NULL THEN 'bad_header' ELSE 'ok' END AS status,
    records, short_records, overlong_records,
    nullif(min(file_id) OVER (PARTITION BY source, file_bytes), file_id) AS copy_of
FROM delivered_texts LEFT JOIN good USING (source, file_id)
