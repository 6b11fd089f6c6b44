SELECT row_id, sessionid,
    rtrim(regexp_replace(regexp_replace(sessionid, '^b[''"]', ''), '[''"]$', ''), '=') AS session_id
FROM contact_log
